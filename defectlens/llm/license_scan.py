"""Licences of files: notices matched to templates, then inherited by folder."""

from __future__ import annotations

import functools
import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from defectlens.llm.skew import attach_groups, stored

#: Licences whose whole text lies in ``license_texts``.
TEXTS = ("Apache-2.0", "Artistic-1.0", "BSD-2-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0",
         "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "NCSA", "OFL-1.1")

_NC_MEANS = ("NonCommercial means not primarily intended for or directed towards commercial advantage or monetary compensation. "
             "For purposes of this Public License, the exchange of the Licensed Material for other material subject to Copyright "
             "and Similar Rights by digital file-sharing or similar means is NonCommercial provided there is no payment of "
             "monetary compensation in connection with the exchange. Share means")
_NONCOMMERCIAL = (("Share means", _NC_MEANS), ("in whole or in part; and", "in whole or in part, for NonCommercial purposes only; and"),
                  ("and Share Adapted Material.", "and Share Adapted Material for NonCommercial purposes only."))
_NO_DERIVATIVES = (("produce, reproduce, and Share Adapted Material", "produce and reproduce, but not Share, Adapted Material"),)

#: Licences that repeat another's text but for some phrases: that other, and what replaces what.
VARIANTS = {
    "BSD-3-Clause": ("BSD-2-Clause", (("THIS SOFTWARE IS PROVIDED", "3. Neither the name of the copyright holder nor the names of its "
                     "contributors may be used to endorse or promote products derived from this software without specific prior "
                     "written permission. THIS SOFTWARE IS PROVIDED"),)),
    "AGPL-3.0": ("GPL-3.0", (
        ("13. Use with the GNU Affero General Public License. Notwithstanding any other provision of this License,",
         "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this "
         "License, if you modify the Program, your modified version must prominently offer all users interacting with it remotely "
         "through a computer network (if your version supports such interaction) an opportunity to receive the Corresponding Source "
         "of your version by providing access to the Corresponding Source from a network server at no charge, through some standard "
         "or customary means of facilitating copying of software. Notwithstanding any other provision of this License,"),
        ("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE"),
        ("GNU General Public License", "GNU Affero General Public License"))),
    "CC-BY-NC-4.0": ("CC-BY-4.0", (*_NONCOMMERCIAL, ("Attribution 4.0", "Attribution-NonCommercial 4.0"))),
    "CC-BY-NC-SA-4.0": ("CC-BY-SA-4.0", (*_NONCOMMERCIAL, ("Attribution-ShareAlike", "Attribution-NonCommercial-ShareAlike"))),
    "CC-BY-ND-4.0": ("CC-BY-4.0", (*_NO_DERIVATIVES, ("Attribution 4.0", "Attribution-NoDerivatives 4.0"))),
    "CC-BY-NC-ND-4.0": ("CC-BY-4.0", (*_NONCOMMERCIAL[:2], *_NO_DERIVATIVES, ("Attribution 4.0", "Attribution-NonCommercial-NoDerivatives 4.0"))),
}

#: Spellings of the names of licences, and the short form they are compared in.
SPELLINGS = [(re.compile(k), v) for k, v in {
    r"(gnu )?affero general public licen[sc]e": "agpl", r"(gnu )?(lesser|library) general public licen[sc]e": "lgpl",
    r"(gnu )?general public licen[sc]e": "gpl", r"(gnu )?free documentation licen[sc]e": "gfdl", r"sil open font licen[sc]e": "ofl",
    r"mozilla public licen[sc]e": "mpl", r"\b(agpl|lgpl|gpl|mpl)[- ]?v(?=\d)": r"\1 ",
    r"creative commons": "cc", r"\bcc[- ]?(zero|0)\b": "cczero", r"non-?commercial": "nc", r"share-? ?alike": "sa",
    r"no-?deriv(ative)?s?": "nd", r"\battribution\b": "by", r"licence": "license",
    r"(\d+ )?(january|february|march|april|may|june|july|august|september|october|november|december),? \d{4}": ""}.items()]

#: The words that a notice must hold to name a licence. Where several fit, the
#: one with the most words counts, so CC BY-SA is not taken for CC BY.
NAMES = {
    "MIT": "mit", "ISC": "isc", "Apache-1.1": "apache 1.1", "Apache-2.0": "apache 2", "BSD-2-Clause": "bsd 2 clause", "BSD-3-Clause": "bsd 3 clause",
    "MPL-1.1": "mpl 1.1", "MPL-2.0": "mpl 2", "CC0-1.0": "cczero", "AGPL-3.0": "agpl 3",
    "GFDL-1.2": "gfdl 1.2", "GFDL-1.3": "gfdl 1.3", "OFL-1.1": "ofl 1.1",
    **{f"GPL-{v}.0": f"gpl {v}" for v in "123"}, **{f"LGPL-{v}": f"lgpl {v.removesuffix('.0')}" for v in ("2.0", "2.1", "3.0")},
    **{f"CC-{kind}-{v}": f"cc {kind.lower().replace('-', ' ')} {v.removesuffix('.0')}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
       for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}

#: What a text has that reserves all rights and grants no licence.
RESERVED = "LicenseRef-All-Rights-Reserved"

#: Such a notice doesn't hold for a file that points to the licence file.
POINTS_ELSEWHERE = re.compile(r"\b(see|in|file) (the )?(accompanying )?(licen[sc]e|copying)\b|\b(licen[sc]e|copying) file\b", re.IGNORECASE)

#: Customary notices; ``{}`` stands for the name.
NOTICES = (
    "{}", "{} license", "{} International License", "This work is licensed under a {} Unported License.",
    "Licensed under the {} license.", "Released under the {} license.", "This work is licensed under the {} license, version.",
    "SPDX-License-Identifier: {}", "This project is licensed under the {} license, see the license file for details.",
    "Licensed under the {} license, version (the License); you may not use this file except in compliance with the License.",
    "This Source Code Form is subject to the terms of the {}, v.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software "
    "Foundation, either version of the License, or (at your option) any later version.",
)

#: Only texts, lines and sentences with one of these words are compared.
NOTICE_WORDS = re.compile(r"licen[sc]|permission|redistribut|copyright|rights reserved|creative commons|\bCC[- ](BY|0)", re.IGNORECASE)

#: Names of files whose licence holds for their folder.
FOLDER_FILES = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.\-].*)?$"

#: A notice counts from this cosine on, a whole licence text from the second.
LEAST_SIMILARITY, WHOLE_TEXT = 0.5, 0.8

#: Two licences whose cosines differ by less can't be told apart.
TOO_CLOSE = 0.005


def _plain(text: str) -> str:
    """``text`` on one line, without the marks that start lines of comments."""
    return " ".join(re.sub(r"(?m)^[ \t]*(?:[#*;%]+|//+|/\*+|--+|<!--)", " ", text).split())


def _words(text: str) -> list[str]:
    text = " ".join(text.lower().split())
    for spelling, short in SPELLINGS:
        text = spelling.sub(short, text)
    return [w.removesuffix(".0") for w in re.findall(r"[a-z]+|\d+(?:\.\d+)*", text)]


def whole_texts() -> dict[str, str]:
    """The full text of every licence that has one here, by SPDX identifier."""
    texts = {x: _plain(pkgutil.get_data("defectlens.llm", f"license_texts/{x}.txt").decode("utf-8")) for x in TEXTS}
    for name, (base, changes) in VARIANTS.items():
        text = texts[base]
        for old, new in changes:
            text = text.replace(old, new)
        texts[name] = text
    return texts


class _Vectors:
    """Sparse TF-IDF vectors of templates, to be compared with others."""

    def __init__(self, templates: Iterable[tuple[str, list]], unknown: bool):
        templates = list(templates)
        seen = Counter(w for _, words in templates for w in set(words))
        self.idf = {w: math.log((1 + len(templates)) / (1 + n)) + 1 for w, n in seen.items()}
        self.rare = math.log(1 + len(templates)) + 1 if unknown else 0.0  # of words that no template has
        self.of: dict[str, list[dict]] = {}
        for name, words in templates:
            self.of.setdefault(name, []).append(self.vector(words))

    def vector(self, words: list) -> dict:
        weights = {w: x for w, n in Counter(words).items() if (x := n * self.idf.get(w, self.rare))}
        length = math.sqrt(sum(x * x for x in weights.values())) or 1.0
        return {w: x / length for w, x in weights.items()}

    def cosine(self, name: str, own: dict) -> float:
        pairs = [(own, v) if len(own) < len(v) else (v, own) for v in self.of[name]]
        return max(sum(x * long.get(w, 0.0) for w, x in short.items()) for short, long in pairs)


class TemplateMatcher:
    """Compares texts with whole licence texts and with customary notices."""

    def __init__(self):
        # Runs of four words hardly occur outside licences, so a licence is
        # found as well in a long file as alone.
        self.texts = _Vectors(((name, self._runs(text)) for name, text in whole_texts().items()), unknown=False)
        self.names = {name: frozenset(words.split()) for name, words in NAMES.items()}
        self.families = {words.split()[0] for words in NAMES.values()}
        self.notices = _Vectors([(name, _words(n.format(words))) for name, words in [*NAMES.items(), *((f, f) for f in self.families)]
                                 for n in NOTICES]
                                + [(RESERVED, _words(n)) for n in ("All rights reserved.", "Copyright (c). All rights reserved.")], unknown=True)

    @staticmethod
    def _runs(text: str) -> list[tuple[str, ...]]:
        words = _words(text)
        return list(set(zip(words, words[1:], words[2:], words[3:])))

    def _notice(self, statement: str) -> tuple[str | None, float]:
        """The licence that a line or sentence names; None if it names none or several."""
        words = _words(statement)
        have = set(words)
        named = [n for n, needed in self.names.items() if needed <= have]
        named = [n for n in named if not any(self.names[n] < self.names[m] for m in named)]
        own = self.notices.vector(words)
        if not named and {"rights", "reserved"} <= have and not self.families & have:
            return RESERVED, self.notices.cosine(RESERVED, own)
        found = max((self.notices.cosine(n, own) for n in named or self.families & have), default=0.0)
        return (named[0] if len(named) == 1 else None), found

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence of ``text`` and the cosine with its template.

        A whole licence text decides before notices. The licence is None if the
        cosine is too low, or if the best two can't be told apart.
        """
        if not NOTICE_WORDS.search(text):
            return None, 0.0
        own = self.texts.vector(self._runs(_plain(text)))
        ranked = sorted(((self.texts.cosine(n, own), n) for n in self.texts.of), reverse=True)
        if ranked[0][0] >= WHOLE_TEXT:
            return (ranked[0][1] if ranked[0][0] - ranked[1][0] >= TOO_CLOSE else None), ranked[0][0]
        # Notices run over several lines or share a paragraph with other text.
        statements = {*text.splitlines(), *(s for part in re.split(r"\n\s*\n", text) if NOTICE_WORDS.search(part)
                                            for s in re.split(r"(?<=[.;])\s+(?=[A-Z])", _plain(part)))}
        found: dict[str | None, float] = {None: ranked[0][0]}
        for name, cosine in (self._notice(s) for s in statements if NOTICE_WORDS.search(s)):
            found[name] = max(cosine, found.get(name, 0.0))
        unclear, reserved = found.pop(None), found.pop(RESERVED, 0.0)
        named = sorted(((c, n) for n, c in found.items() if c >= LEAST_SIMILARITY), reverse=True)
        if not named and unclear < LEAST_SIMILARITY <= reserved and not POINTS_ELSEWHERE.search(_plain(text)):
            return RESERVED, reserved
        if not named:
            return None, max(unclear, 0.0)
        alone = len(named) == 1 or named[0][0] - named[1][0] >= TOO_CLOSE
        return (named[0][1] if alone else None), named[0][0]


@functools.cache
def template_matcher() -> TemplateMatcher:
    """The matcher of this process."""
    return TemplateMatcher()


def file_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file, from its own notice or the nearest folder's.

    A text that speaks of licences is compared with whole licence texts, and its
    lines and sentences with customary notices. A file without a notice takes the
    licence of the closest folder above it that holds a licence file (such as
    ``LICENSE`` or ``COPYING``). A notice whose licence can't be told gives null,
    for the file and, in a licence file, for its folder. A file that only reserves
    all rights gets ``RESERVED`` and inherits nothing.

    Returns ``path_col``, ``license`` (null if none applies), ``similarity`` of
    the file's own best line, and ``inherited_from``, the folder. If a folder has
    several licence files, the most similar one counts, then the first by name.
    Null texts have no notice; files without a path inherit nothing. Other
    columns are ignored.
    """
    @F.pandas_udf("struct<license string, similarity double>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = template_matcher()
        for texts in batches:
            yield pd.DataFrame([matcher.best(t) for t in texts.fillna("")], columns=["license", "similarity"])

    name = F.substring_index(path_col, "/", -1)
    folder = F.when(F.instr(path_col, "/") > 0, F.regexp_replace(path_col, "/[^/]*$", "")).otherwise(
        F.when(F.col(path_col).isNotNull(), F.lit("")))
    own = stored(files.select(F.col(path_col), folder.alias("_folder"), F.coalesce(name.rlike(FOLDER_FILES), F.lit(False)).alias("_rules"),
                              matched.asNondeterministic()(F.col(text_col)).alias("_m"))
                 .select(path_col, "_folder", "_rules", "_m.*"), "licenses")
    noticed = F.col("similarity") >= LEAST_SIMILARITY
    ruling = (own.filter(F.col("_rules") & noticed).groupBy(F.col("_folder").alias("_above"))
              .agg(F.min_by("license", F.struct(-F.col("similarity"), F.col(path_col))).alias("_license")))
    # Folders are far fewer than files: each finds its nearest ruling ancestor once.
    folders = own.filter("_folder IS NOT NULL").groupBy("_folder").agg(F.count(F.lit(1)).alias("_files"))
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (folders.select("_folder", "_files", F.explode(F.array_distinct(above)).alias("_above")).join(ruling, "_above")
               .groupBy("_folder", "_files").agg(F.max_by(F.struct("_above", "_license"), F.length("_above")).alias("_from")))
    found = attach_groups(own, nearest, "_folder", "_files", own.count())
    return found.select(path_col, F.when(noticed, F.col("license")).otherwise(F.col("_from._license")).alias("license"), "similarity",
                        F.when(~noticed, F.col("_from._above")).alias("inherited_from"))
