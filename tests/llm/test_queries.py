"""The text queries over a small landed folder, column by column.

Its tables are made up for the test and carry extra columns whose names clash
with those of results.
"""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from defectlens.llm import byte_bpe, queries, repeated_passages
from tests.llm.test_operators import odd_rows, prose, secrets_by_expression


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def texts() -> dict[int, str | None]:
    secrets = ["é password: 'abcdefgh', token=abc\nghp_" + "b" * 36, "key " + "0af" * 9 + " AKIA" + "Q" * 17]
    bad = ["\n".join(w.upper() + "!! $$$" for w in prose(i, 40).split()) for i in range(100, 140)]
    good = [prose(i, 80).replace(" pi", ".\npi") for i in range(140, 180)]
    return dict(enumerate([t for _, t, _ in odd_rows()] + secrets + bad + good))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("landed"))
    rows = [(i, t, "en" if i % 3 else None, "web" if i % 2 else "mail", "clash", 1, b"clash") for i, t in texts().items()]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, secrets string, score int, token_ids binary")
     .repartition(3).write.parquet(f"{out}/documents.parquet"))
    labels = [(i, int("$$$" not in (t or "$$$"))) for i, t in texts().items()]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{out}/labels.parquet")
    return out


def test_token_digests(spark, folder):
    tiktoken = pytest.importorskip("tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=queries.vocabulary(spark), special_tokens={})
    expected = {}
    for i, t in texts().items():
        ids = plain.encode_ordinary(t or "")
        expected[i] = (len(ids), digest(np.array(ids, "<u4").tobytes()), digest((t or "").encode()))
    found = queries.token_digests(spark, folder, os.environ["TOKENIZER_DIR"]).collect()
    assert len(found) == len(expected) and {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in found} == expected


def test_secret_spans(spark, folder):
    expected = {}
    for i, t in texts().items():
        spans = secrets_by_expression(t)
        base = [s for s in spans if s[0] in ("assign", "access", "hex")]
        listed, base_listed = (",".join(f"{k}:{a}:{b}" for k, a, b in x) for x in (spans, base))
        expected[i] = (*(sum(k == kind for k, _, _ in base) for kind in ("assign", "access", "hex")), digest(base_listed.encode()), listed)
    found = queries.secret_spans(spark, folder).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans").collect()
    assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected


def test_repeated_passage_digests(spark, folder):
    size, raw = repeated_passages.PASSAGE, {i: (t or "").encode() for i, t in texts().items()}
    places: dict[bytes, int] = {}
    for b in raw.values():
        for k in range(len(b) - size + 1):
            places[b[k:k + size]] = places.get(b[k:k + size], 0) + 1
    expected = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - size + 1):
            if places[b[k:k + size]] > 1:
                gone[k:k + size] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[i] = (len(b), int(gone.sum()), runs, digest(bytes(x for x, g in zip(b, gone) if not g)))
    found = queries.repeated_passage_digests(spark, folder).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert len(found) == len(expected) and {r[0]: tuple(r[1:]) for r in found} == expected


def test_document_quality(spark, folder):
    found = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert found.keys() == texts().keys()
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    judged = [(r.predicted, int("$$$" not in (texts()[i] or "$$$"))) for i, r in found.items() if r.held_out and len(texts()[i] or "") > 300]
    assert len(judged) > 10 and sum(a == b for a, b in judged) >= 0.9 * len(judged)


def test_pipeline(spark, folder):
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    kept = [texts()[i] or "" for i in found]
    assert found and all(r.round_trip and r.n_tokens * 4 == len(r.token_ids) for r in found.values())
    assert len({" ".join(t.split()) for t in kept}) == len(kept) and not any("$$$" in t for t in kept)
    # The odd rows hold many near-copies of one text; at most one of them stays.
    group = {r.doc_id for r in queries.near_duplicates(spark, folder).filter("component_id = 0").collect()}
    assert len(group) > 5 and len(group & found.keys()) <= 1
