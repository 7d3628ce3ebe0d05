"""Label flattening on many generated field values, against the plain-Python
reading of the same rules."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from defectlens.functions.labels import variant_label
from tests import brute_force as bf

WORDS = ["", "A", "Data - Migration", "SAP Security", "na", " NA", "Ünïcode", "x, y", "[x]", "true"]


def _scalar(rng: random.Random, top: bool = False):
    kind = rng.randrange(6)
    if kind == 0:
        return rng.choice(WORDS)
    if kind == 1:
        return rng.randrange(-5, 50)
    if kind == 2:
        # Whole numbers written with a decimal point keep their ".0" only as a
        # field's own value; inside an option object they print without it.
        return float(rng.randrange(-3, 40)) if top and rng.random() < 0.5 else rng.randrange(0, 99) / 10 + 0.55
    if kind == 3:
        return rng.choice([True, False])
    return None


def _option(rng: random.Random):
    obj = {}
    for key in rng.sample(["value", "name", "displayName", "id", "self", "child"], rng.randrange(0, 5)):
        obj[key] = {"value": rng.choice(WORDS)} if key == "child" else _scalar(rng)
    return obj


def _value(rng: random.Random):
    kind = rng.randrange(4)
    if kind == 0:
        return _scalar(rng, top=True)
    if kind == 1:
        return _option(rng)
    return [rng.choice([_option(rng), _option(rng), _scalar(rng), []]) for _ in range(rng.randrange(0, 4))]


def test_labels_of_generated_values(spark):
    rng = random.Random(20240314)
    cases = [{"f": _value(rng)} if rng.random() > 0.05 else {} for _ in range(600)]
    df = spark.createDataFrame([(i, json.dumps(c)) for i, c in enumerate(cases)], "i INT, doc STRING")
    field = F.try_variant_get(F.parse_json("doc"), "$.f", "variant")
    got = dict(df.select("i", variant_label(field).alias("label")).collect())
    expected = {i: bf.label(c.get("f"), "f" in c) for i, c in enumerate(cases)}
    wrong = {i: (cases[i], got[i], expected[i]) for i in expected if got[i] != expected[i]}
    assert not wrong, list(wrong.items())[:5]
