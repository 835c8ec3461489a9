"""Hash keys and the Python-compatible printing of doubles."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from vaultcast.functions.hashing import key_part, literal_part, stable_hash
from vaultcast.functions.numbers import with_python_float_text


def test_reproducible_key_ignores_case_and_padding(spark):
    df = spark.createDataFrame([("A", 1), (" a ", 1)], "p string, n int")
    keys = df.select(stable_hash(key_part("p"), key_part("n")).alias("k")).collect()
    assert {r.k for r in keys} == {"f022e2d2be734f6e1add7fe135caa1dc"}


def test_known_keys(spark):
    df = spark.createDataFrame([(2020, 1, "Supplier A", "100", "Item A", "WINE", 10.5, 2.0, 5.0)],
                               "y int, m int, s string, c string, d string, t string, a double, b double, w double")
    row = df.select(
        stable_hash(literal_part("PERIOD"), key_part("y"), key_part("m")).alias("period"),
        stable_hash(literal_part("SUPPLIER"), key_part("s")).alias("supplier"),
        stable_hash(literal_part("PRODUCT"), key_part("c"), key_part("d")).alias("product"),
        stable_hash(literal_part("SALE"), key_part("y"), key_part("m"), key_part("s"), key_part("c"), key_part("t")).alias("sale"),
    ).first()
    texts = with_python_float_text(with_python_float_text(with_python_float_text(df, "a", "ta"), "b", "tb"), "w", "tw")
    metrics = texts.select(stable_hash(key_part("ta"), key_part("tb"), key_part("tw")).alias("m")).first().m
    assert row.period == "3c347d3c11ce5b23ef09eca432241dd6"
    assert row.supplier == "cf435b38daaa1c17ed82f93f20373897"
    assert row.product == "3aaf9a305857efb8883df7dba9b0506d"
    assert row.sale == "a99e85887f356dfe85201b46505cb1f0"
    assert metrics == "e9fbc045c4c2b9fb433007fadc9eafc1"


def test_null_part_keeps_an_empty_slot(spark):
    df = spark.createDataFrame([(None, "x")], "a string, b string")
    got = df.select(stable_hash(literal_part("P"), key_part("a"), key_part("b")).alias("k")).first().k
    want = spark.sql("select substring(sha2('P||X', 256), 1, 32) as k").first().k
    assert got == want


def _sample_doubles():
    rng = random.Random(7)
    values = [0.0, -0.0, 10.5, 2.0, 1e7, 1e-4, 1e16, 1e-5, 1.5e16, 9999999999999998.0, 123456789.0,
              0.001, 0.1 + 0.2, 1 / 3, -12.25, 1e22, 1.7976931348623157e308, 1e-300, 2.82879384806159e17, 12345678.9,
              float("inf"), float("-inf")]
    for _ in range(400):
        mag = 10 ** rng.uniform(-8, 20)
        values.append(round(rng.choice([-1, 1]) * mag, rng.randint(0, 6)))
        values.append(rng.randint(-10**6, 10**6) / 100)
    return values


def test_python_float_text_matches_python(spark):
    values = _sample_doubles()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in with_python_float_text(df, "x", "t").select("t").collect()]
    mismatches = [(v, g) for v, g in zip(values, got) if str(v) != g]
    assert not mismatches, mismatches[:10]


def test_python_float_text_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (math.nan,)], "x double")
    assert [r.t for r in with_python_float_text(df, "x", "t").select("t").collect()] == [None, "nan"]
