"""Each text operator against a brute-force reading of small, made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from defectlens.llm import (byte_bpe, exact_dedup, license_scan, line_quality, nearest_vectors, preference_format,
                            repeated_passages, secret_scan, similar_documents, source_mixing)

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi rho sigma tau".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def odd_rows() -> list[tuple[int, str | None, str]]:
    """Made-up texts: copies, near-copies, nulls, empty, short and long ones."""
    base, long = prose(1, 120), prose(2, 5000)
    texts = [base, base, base.upper(), base.replace(" ", "\n\t"), base + " one more word", prose(3, 60) + " " + base, None, "", "  \n",
             "one two", "one  two", "é ü ß 日本", long, long + " end", "x" * 3000, "ab" * 400, prose(4, 90)]
    texts += [" ".join([*base.split()[:i], "changed", *base.split()[i + 1:]]) for i in range(0, 120, 9)]
    return [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    # keep_id, text_sha256 and score are extra columns whose names clash with results.
    return spark.createDataFrame(odd_rows(), "doc_id long, text string, keep_id string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_exact_duplicates(docs, nothing):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, _ in odd_rows()}
    for r in exact_dedup.exact_duplicates(docs).collect():
        same = [i for i, t in texts.items() if t == texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_similar_groups(docs, nothing):
    sets = {}
    for i, t, _ in odd_rows():
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:  # labels spread along the links until they settle
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert similar_documents.similar_groups(nothing).count() == 0


def test_unlike_documents_that_share_a_phrase_are_not_searched(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "SKETCH_BITS", 4)  # buckets as crowded as those of a large corpus
    edges, search = [], similar_documents._block_links

    def recorded(texts, profiles, found):
        edges.extend((r.a, r.b) for r in found.collect())
        return search(texts, profiles, found)

    monkeypatch.setattr(similar_documents, "_block_links", recorded)
    phrases = [" ".join(f"w{i}x{k}" for k in range(8)) for i in range(81)]
    rows = [(i, f"{phrases[i]} {phrases[i + 1]}") for i in range(80)] + [(100, phrases[0] * 3 + " one"), (101, phrases[0] * 3 + " two")]
    groups = {r.doc_id: r.component_id for r in similar_documents.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {i: i for i in range(80)} | {100: 100, 101: 100}
    assert edges == [(101, 100)]


def test_sketches_never_rule_out_similar_documents():
    random = np.random.default_rng(5)
    for n in [1, 3, 4, 7, 40, 255, 256, 257, 1030, 5000]:
        shingles = random.integers(0, 2**64, 2 * n, dtype=np.uint64)
        for extra in (0, n // 3):
            a, b = np.sort(shingles[:n]), np.sort(shingles[:n + extra])
            assert similar_documents.may_be_similar(similar_documents.overlap_sketch(a), similar_documents.overlap_sketch(b))
            assert similar_documents.may_be_similar(similar_documents.overlap_sketch(b), similar_documents.overlap_sketch(a))
        if n > 3:
            assert not similar_documents.may_be_similar(similar_documents.overlap_sketch(np.sort(shingles[:n])),
                                                        similar_documents.overlap_sketch(np.sort(shingles[n:])))


def test_similar_groups_in_several_shards(docs, monkeypatch):
    expected = {tuple(r) for r in similar_documents.similar_groups(docs).collect()}
    monkeypatch.setattr(similar_documents, "SHARD_SHINGLES", 300)
    assert {tuple(r) for r in similar_documents.similar_groups(docs).collect()} == expected


def test_byte_bpe_matches_the_reference_tokenizer(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_bpe.load_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, ranks), ranks).collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(r.text or "")
        assert r.decoded.decode() == (r.text or "")


def test_line_quality_tells_good_from_bad(spark):
    bad = [(i, "\n".join(w.upper() + "!! $$$" for w in prose(i, 40).split()), 0) for i in range(60)]
    good = [(i, prose(i, 80).replace(" pi", ".\npi"), 1) for i in range(60, 120)]
    rows = spark.createDataFrame(bad + good, "doc_id long, text string, quality int")
    model = line_quality.fit_line_quality(rows.drop("quality"), rows.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = line_quality.with_line_quality(rows, model).filter("doc_id % 2 = 1").collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in scored)
    empty = line_quality.with_line_quality(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert empty[0].score == empty[1].score and 0 <= empty[0].score <= 1


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(5)
    scores, pairs = rng.normal(size=4), rng.normal(size=(2, 2))
    weight = {}
    for n in range(16):
        y = [n >> k & 1 for k in range(4)]
        weight[tuple(y)] = np.exp(sum(s * v for s, v in zip(scores, y)) + sum(pairs[a, b] for a, b in zip(y, y[1:])))
    total = sum(weight.values())
    p, _ = line_quality.marginals(scores, np.array([4]), pairs)
    assert np.allclose(p, [sum(w for y, w in weight.items() if y[k]) / total for k in range(4)])


def test_repeated_passages(docs, nothing):
    raw = {i: (t or "").encode() for i, t, _ in odd_rows()}
    size = repeated_passages.PASSAGE
    seen: dict[bytes, int] = {}
    for b in raw.values():
        for k in range(len(b) - size + 1):
            seen[b[k:k + size]] = seen.get(b[k:k + size], 0) + 1
    for r in repeated_passages.without_repeats(docs).collect():
        b, gone = raw[r.doc_id], set()
        for k in range(len(b) - size + 1):
            if seen[b[k:k + size]] > 1:
                gone.update(range(k, k + size))
        assert bytes(r.kept) == bytes(x for k, x in enumerate(b) if k not in gone)
    assert repeated_passages.without_repeats(nothing).count() == 0


# Kind, expression, and the group that needs so many characters.
SECRETS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24), ("hub", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    ("webtoken", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 1),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1))


def secrets_by_expression(text):
    found = sorted((m.start(), k, kind, m.end()) for k, (kind, pattern, group, least) in enumerate(SECRETS)
                   for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least)
    return [(kind, start, end) for start, _, kind, end in found]


def test_secrets(spark):
    # Made-up credentials in the forms that the rules look for.
    texts = [None, "", "é token: 'abcdefg' AKIA" + "Z" * 16 + " x" + "a1" * 12, "secret=abc PassWord==ab12.cd", "ghp_" + "a" * 36]
    rows = spark.createDataFrame(list(enumerate(texts + texts)), "secrets int, text string")
    found = secret_scan.with_secrets(rows, out_col="found").collect()
    assert len(found) == 10
    for r in found:
        assert [tuple(s) for s in r.found] == [(k, a, e) for k, a, e in secrets_by_expression(r.text)]
    assert secret_scan.with_secrets(rows.limit(0)).collect() == []


@pytest.mark.parametrize("piece", [3, 2048])
def test_secrets_of_random_texts(monkeypatch, piece):
    monkeypatch.setattr(secret_scan, "PIECE_BYTES", piece)
    # Made-up fragments of credentials, put together at random.
    parts = ["password", "PassWd", "token", "api_key", '"', "'", " ", ":", "=", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "deadbeef", "ghp_",
             "x" * 20, "eyJ", ".", ".eyJ", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "é", "\n", ",", "ſ", "\u212a", "/"]
    draw, scanner = random.Random(piece), secret_scan.SecretScanner()
    for _ in range(1000):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(4)]
        assert scanner.find(texts) == [secrets_by_expression(t) for t in texts]


def test_secrets_of_long_unbroken_texts():
    scanner = secret_scan.SecretScanner()
    for text in ("word " * 100_000 + "token=abcdefgh", "ab" * 100_000, "token" + " " * 100_000 + "= abcdefg"):
        assert scanner.find([text]) == [secrets_by_expression(text)]


def test_nearest_vectors(spark):
    x = np.random.default_rng(6).normal(size=(300, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=5).collect()
    hits = 0
    for r in found:
        apart = np.sqrt(((x - x[r.query_id]) ** 2).sum(axis=1))
        assert r.score == pytest.approx(apart[r.vec_id])
        hits += r.vec_id in np.argsort(apart)[1:6]
    assert len(found) == 75 and hits >= 0.9 * 75


def test_equal_vectors_give_the_smallest_ids(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0, 3.0]) for i in range(2000)], "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_neighbours(vectors, vectors.filter("vec_id = 5")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(i, 0.0) for i in range(11) if i != 5]


def test_preferences(spark):
    # Made-up conversations: same first turns, different answers.
    schema = "conv_id int, turn int, role string, text string"
    chosen = spark.createDataFrame([(1, 1, "user", "q"), (1, 2, "assistant", "good"), (2, 1, "user", "same"), (3, 1, None, None), (3, 2, "assistant", "a")], schema)
    rejected = spark.createDataFrame([(1, 1, "user", "q"), (1, 2, "assistant", "bad"), (1, 3, "user", "why"), (2, 1, "user", "same"), (3, 1, "user", "")], schema)
    found = {r.pair_id: r for r in preference_format.format_preferences(chosen, rejected).collect()}
    assert set(found) == {1, 3}
    assert found[1].prompt == "<|user|>\nq<|end|>\n" and [s.learn for s in found[1].rejected] == [True, False]
    assert found[3].prompt_turns == 1 and found[3].rejected == []


def test_licenses(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/c.txt", "text"), ("a/b/d.txt", "Licensed under the Apache License, Version 2.0."),
             ("z.txt", None), (None, "x"), ("a/b/e/COPYING", "no notice")]
    rows = license_scan.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    found = {r.path: (r.license, r.inherited_from) for r in rows}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c.txt": ("MIT", "a"), "a/b/d.txt": ("Apache-2.0", None), "z.txt": (None, None),
                     None: (None, None), "a/b/e/COPYING": ("MIT", "a")}


def test_related_licenses_are_told_apart(spark):
    best = license_scan.template_matcher().best
    for name, text in license_scan.whole_texts().items():
        # Made up: a copyright line and program text around the licence.
        assert best(f"Copyright 2020 Example\n\n{text}\n\n{prose(5, 2000)}")[0] == name
    header = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} License as\n"
              "# published by the Free Software Foundation; either version {} of the\n# License, or (at your option) any later version.\n")
    notices = {"GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991": "GPL-2.0", "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "LGPL-3.0",
               "GNU AFFERO GENERAL PUBLIC LICENSE\n  Version 3, 19 November 2007": "AGPL-3.0", header.format("General Public", "2"): "GPL-2.0",
               header.format("Lesser General Public", "2.1"): "LGPL-2.1", "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
               "Creative Commons Attribution 3.0 Unported License": "CC-BY-3.0", "Licensed under the GPL.": None,
               "Licensed under either the MIT license or the Apache License, Version 2.0.": None}
    assert {text: best(text)[0] for text in notices} == notices
    files = [("LICENSE", "Released under the MIT License."), ("a.py", "Licensed under the GPL."), ("b/COPYING", "Licensed under the GPL."), ("b/c.py", "text")]
    rows = license_scan.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {"LICENSE": "MIT", "a.py": None, "b/COPYING": None, "b/c.py": None}


def test_reserved_rights_inherit_nothing(spark):
    # Made-up notices.
    files = {"LICENSE": ("Released under the MIT License.", "MIT"), "a.txt": ("Some text.\nAll rights reserved.\nMore text.", license_scan.RESERVED),
             "b.txt": ("Copyright (c) 2020 Example Ltd. All rights reserved.", license_scan.RESERVED),
             "c.txt": ("Copyright 2020 Example. All rights reserved.\nLicensed under the Apache License, Version 2.0.", "Apache-2.0"),
             "d.txt": ("Copyright 2020 Example. All rights reserved.\nUse is governed by a license that can be found in the LICENSE file.", "MIT")}
    rows = license_scan.file_licenses(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.license for r in rows} == {p: name for p, (_, name) in files.items()}
    assert {r.path for r in rows if r.inherited_from is not None} == {"d.txt"}


def test_raking_meets_its_margins(spark):
    cells = spark.createDataFrame([("a", "x", 90), ("a", "y", 10), ("b", "x", 5), ("b", "y", 45)], "source string, lang string, tokens long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.3, "y": 0.7}}
    rows = source_mixing.raked_weights(cells, ["source", "lang"], targets=targets, rounds=30).collect()
    assert sum(r.weight for r in rows if r.source == "a") == pytest.approx(0.5, abs=1e-3)
    assert sum(r.weight for r in rows if r.lang == "x") == pytest.approx(0.3, abs=1e-3)


def test_sampled_tokens_meet_their_targets(spark):
    # b and y must gain far more than all their documents once.
    rows = [(i, "b" if i % 10 == 0 else "a", "y" if i % 7 == 0 else "x", 50 + i % 100) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.4, "y": 0.6}}
    plan = source_mixing.mixing_plan(docs, {"source": docs.source, "lang": docs.lang}, docs.size, targets=targets).collect()
    mixed = sum(r.tokens * r.copies for r in plan)
    assert mixed == pytest.approx(0.8 * sum(r.tokens for r in plan), rel=0.02)
    for margin, shares in targets.items():
        for value, share in shares.items():
            assert sum(r.tokens * r.copies for r in plan if r[margin] == value) / mixed == pytest.approx(share, abs=0.02)
    assert all(r.sampled == (r.copies > 0) for r in plan)
