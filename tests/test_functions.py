"""Column expressions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from defectlens.functions.dates import business_days_between, nth_business_day, ordinal_label, strict_date
from defectlens.functions.labels import has_any_token, variant_label

D = dt.date

LABEL_CASES = [
    (None, "Unassigned"),
    ("null", "Unassigned"),
    ("{}", "Unassigned"),
    ("[]", "Unassigned"),
    ('["a","b"]', "Unassigned"),
    ('{"name":"B","displayName":"C"}', "C"),
    ('[{"name":"B","displayName":"C"}]', "B"),
    ('{"value":"","name":"B"}', "B"),
    ('{"value":"P","child":{"value":"Q"}}', "P"),
    ('[{"value":"A"},{"id":1},"x",null,{"displayName":"D"}]', "A, D"),
    ('""', ""),
    ('"[x]"', "[x]"),
    ("3", "3"),
    ("2.5", "2.5"),
    ("true", "True"),
    ("false", "False"),
    ('[{"value":""},{"name":""}]', "Unassigned"),
]


def test_variant_label(spark):
    df = spark.createDataFrame([(i, j) for i, (j, _) in enumerate(LABEL_CASES)], "i INT, j STRING")
    got = dict(df.select("i", variant_label(F.try_parse_json("j")).alias("label")).collect())
    assert [got[i] for i in range(len(LABEL_CASES))] == [want for _, want in LABEL_CASES]


@pytest.mark.parametrize("created, as_of, age", [
    (None, D(2024, 1, 25), None),
    (D(2024, 1, 25), D(2024, 1, 25), 0),
    (D(2024, 1, 24), D(2024, 1, 25), 1),
    (D(2024, 1, 23), D(2024, 1, 25), 2),
    (D(2024, 1, 15), D(2024, 1, 25), 8),
    (D(2024, 1, 12), D(2024, 1, 25), 9),
    (D(2024, 1, 19), D(2024, 1, 20), 1),
    (D(2024, 1, 20), D(2024, 1, 22), 0),
    (D(2024, 1, 27), D(2024, 1, 25), -1),
    (D(2024, 1, 29), D(2024, 1, 26), -1),
    (D(2024, 3, 14), D(2024, 1, 1), -53),
])
def test_business_days_examples(spark, created, as_of, age):
    df = spark.createDataFrame([(created, as_of)], "c DATE, a DATE")
    assert df.select(business_days_between(F.col("c"), F.col("a"))).first()[0] == age


def _weekdays(a: dt.date, b: dt.date) -> int:
    if a <= b:
        return sum(1 for k in range((b - a).days) if (a + dt.timedelta(k)).weekday() < 5)
    return -sum(1 for k in range(1, (a - b).days + 1) if (b + dt.timedelta(k)).weekday() < 5)


def test_business_days_against_counting(spark):
    start = D(2023, 12, 20)
    pairs = [(start + dt.timedelta(i), start + dt.timedelta(j)) for i in range(0, 30) for j in range(0, 30)]
    df = spark.createDataFrame(pairs, "c DATE, a DATE")
    got = df.select("c", "a", business_days_between(F.col("c"), F.col("a")).alias("n")).collect()
    assert all(r.n == _weekdays(r.c, r.a) for r in got)


def test_nth_business_day(spark):
    rows = [(D(2024, 1, 25), i) for i in range(5)] + [(D(2024, 1, 27), i) for i in range(4)]
    df = spark.createDataFrame(rows, "d DATE, i INT")
    got = [r[0] for r in df.select(nth_business_day(F.col("d"), F.col("i"))).collect()]
    assert got == [D(2024, 1, 25), D(2024, 1, 26), D(2024, 1, 29), D(2024, 1, 30), D(2024, 1, 31),
                   D(2024, 1, 29), D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1)]


def test_ordinal_label(spark):
    days = [1, 2, 3, 4, 11, 12, 13, 21, 22, 23, 31]
    df = spark.createDataFrame([(D(2024, 3, d),) for d in days], "d DATE")
    got = [r[0] for r in df.select(ordinal_label(F.col("d"))).collect()]
    assert got == ["Mar 1st", "Mar 2nd", "Mar 3rd", "Mar 4th", "Mar 11th", "Mar 12th", "Mar 13th",
                   "Mar 21st", "Mar 22nd", "Mar 23rd", "Mar 31st"]


def test_strict_date(spark):
    texts = ["2024-03-14", "2024-02-30", "14/03/2024", "TBD", "", "Unassigned", "2024-03-14T00:00:00",
             "2024-3-4", None, "2051-01-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r[0] for r in df.select(strict_date(F.col("t"))).collect()]
    assert got == [D(2024, 3, 14), None, None, None, None, None, None, None, None, D(2051, 1, 1)]


def test_tokens_match_whole_values(spark):
    labels = ["NA", "MENA", "NA, LA", "NA,LA", " NA", "na", "Global", "LA, MENA"]
    df = spark.createDataFrame([(x,) for x in labels], "r STRING")
    got = [r[0] for r in df.filter(has_any_token(F.col("r"), ["NA"])).collect()]
    assert got == ["NA", "NA, LA"]
