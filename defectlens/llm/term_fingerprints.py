"""Document fingerprints from the terms that tell documents apart (I-Match).

Very frequent and very rare terms say little about a document, so only terms
within a band of document frequency form the lexicon. The lexicon is dealt at
random to ``FAMILIES`` families, each with ever smaller subsets, half as large
every time. A family's part of the fingerprint is the hash of the document's
sorted terms in the smallest subset that holds any of them. Small edits leave most parts
alone, whatever the length of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.skew import stored

FAMILIES = 32

#: Share of all documents that a term of the lexicon is found in: above the first, up to the second.
LEAST_SHARE, MOST_SHARE = 0.0005, 0.05

#: Document frequencies are counted in so many slots of hashed terms. Terms that
#: share a slot count together, which only blurs the edges of the band.
SLOTS = 1 << 20

_NO_TERM, _BETWEEN = "-", "."


def _terms(text: Column) -> Column:
    """Hashes of the distinct terms: letters, digits and characters beyond ASCII, in lower case."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - (SLOTS.bit_length() - 1)).cast("int")


def lexicon(docs: DataFrame, text_col: str = "text", least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> bytes:
    """Marks the slots of terms within the band, one byte per slot.

    All whole texts are counted. The result has a fixed size of ``SLOTS`` bytes.
    """
    slots = F.explode(F.array_distinct(F.transform(_terms(F.col(text_col)), _slot)))
    counts = stored(docs.select(slots.alias("slot")).groupBy("slot").agg(F.count(F.lit(1)).alias("n")), "lexicon")
    n_docs = docs.count()
    within = counts.filter((F.col("n") > least_share * n_docs) & (F.col("n") <= most_share * n_docs))
    # Bitmaps of 32,768 slots each: a few dozen rows for the driver.
    number = F.col("slot") + 1  # bitmaps number their values from 1
    maps = within.groupBy(F.bitmap_bucket_number(number).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    marks = bytearray(SLOTS)
    for r in maps.collect():
        first = (r.bucket - 1) * 8 * len(r.bits)
        for i, byte in enumerate(r.bits):
            for k in range(8):
                if byte >> k & 1:
                    marks[first + 8 * i + k] = 1
    return bytes(marks)


def fingerprint(text: Column, marks: bytes) -> Column:
    """The fingerprint of ``text`` under a ``lexicon``, as one string.

    Equal texts have equal fingerprints. A text without any term of the lexicon
    is judged by all its terms. Null counts as empty, and texts without terms
    have an empty fingerprint.
    """
    known = F.lit(bytearray(marks))
    every = F.array(_terms(text))  # an array of one, so that the terms are computed once
    chosen = F.transform(every, lambda terms: F.struct(terms.alias("all"), F.filter(
        terms, lambda t: F.substring(known, _slot(t) + 1, F.lit(1)) == F.lit(bytearray(b"\x01"))).alias("within")))
    used = F.transform(chosen, lambda c: F.when(F.size(c["within"]) > 0, c["within"]).otherwise(c["all"]))
    dealt = F.transform(used, lambda terms: F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t), 1)))

    def part(terms: Column) -> Column:
        # The smallest subset has the terms whose highest bit is that of the least term.
        least = F.array_min(terms)
        subset = F.filter(terms, lambda t: t.bitwiseXOR(least) <= t.bitwiseAND(least))
        return F.when(F.size(terms) > 0, F.lower(F.lpad(F.hex(F.xxhash64(F.sort_array(subset)).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))).otherwise(_NO_TERM)

    families = F.transform(dealt, lambda terms: F.transform(F.sequence(F.lit(0), F.lit(FAMILIES - 1)), lambda k: F.filter(
        terms, lambda t: t.bitwiseAND(F.lit(FAMILIES - 1)) == k)))
    parts = F.transform(families, lambda groups: F.when(F.exists(groups, lambda g: F.size(g) > 0), F.array_join(F.transform(groups, part), _BETWEEN)))
    return F.coalesce(F.get(parts, F.lit(0)), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts among those that either fingerprint has, from 0 to 1."""
    pairs = F.arrays_zip(F.split(a, r"\.").alias("a"), F.split(b, r"\.").alias("b"))
    filled = F.size(F.filter(pairs, lambda p: (F.coalesce(p["a"], F.lit(_NO_TERM)) != _NO_TERM) | (F.coalesce(p["b"], F.lit(_NO_TERM)) != _NO_TERM)))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != _NO_TERM)))
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(equal / filled)


def with_fingerprint(docs: DataFrame, marks: bytes, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; ``out_col`` replaces a column of that name."""
    return docs.withColumn(out_col, fingerprint(F.col(text_col), marks))
