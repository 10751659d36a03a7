"""Column functions on small hand-written rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterbox.functions import expressions as X


def _one(spark, expr, ddl, row):
    return spark.createDataFrame([row], ddl).select(expr.alias("v")).first()["v"]


def test_minutes_between_counts_boundaries(spark):
    ddl = "a timestamp_ntz, b timestamp_ntz"
    t = dt.datetime
    assert _one(spark, X.minutes_between("a", "b"), ddl, (t(2019, 1, 1, 10, 0, 59), t(2019, 1, 1, 10, 1))) == 1
    assert _one(spark, X.minutes_between("a", "b"), ddl, (t(2019, 1, 1, 10, 0), t(2019, 1, 1, 10, 0, 59))) == 0
    assert _one(spark, X.minutes_between("a", "b"), ddl, (t(2019, 1, 31, 23, 59, 59), t(2019, 1, 31, 23, 58))) == -1
    assert _one(spark, X.minutes_between("a", "b"), ddl, (t(1965, 3, 1, 0, 0, 30), t(1965, 3, 1, 0, 1))) == 1
    assert _one(spark, X.minutes_between("a", "b"), ddl, (None, t(2019, 1, 1))) is None


def test_surrogate_key_known_value_and_nulls(spark):
    ddl = "v int, p timestamp_ntz, z int, s string"
    key = X.surrogate_key("v", "p", "z", "s")
    assert _one(spark, key, ddl, (1, dt.datetime(2019, 1, 1, 0, 0, 59), 74, "Green")) == \
        "4ab084f9e790dc7343e8008dbec89c1b"
    assert _one(spark, key, ddl, (1, None, 74, "Green")) != _one(spark, key, ddl, (1, None, None, "Green"))


def test_fingerprint_collides_without_separator(spark):
    ddl = "a bigint, b bigint"
    assert _one(spark, X.row_fingerprint("a", "b"), ddl, (1, 23)) == \
        _one(spark, X.row_fingerprint("a", "b"), ddl, (12, 3))
    assert _one(spark, X.row_fingerprint("a", "b", separator="|"), ddl, (1, 23)) != \
        _one(spark, X.row_fingerprint("a", "b", separator="|"), ddl, (12, 3))
    digest = _one(spark, X.row_fingerprint_bytes("a", "b"), ddl, (1, None))
    assert len(digest) == 16


def test_vendor_names_and_period_labels(spark):
    assert _one(spark, X.vendor_name("v"), "v int", (2,)) == "VeriFone Inc."
    assert _one(spark, X.vendor_name("v"), "v int", (5,)) is None
    assert _one(spark, X.period_label("d", "yyyy_MM"), "d date", (dt.date(2019, 3, 9),)) == "2019_03"
    assert _one(spark, X.month_start("t"), "t timestamp_ntz", (dt.datetime(2019, 3, 9, 5),)) == dt.date(2019, 3, 1)


def test_round_half_up_and_casts(spark):
    assert _one(spark, X.round_half_up("x", 2), "x double", (1.005,)) == 1.01
    assert _one(spark, X.round_half_up("x", 2), "x double", (-1.005,)) == -1.01
    assert _one(spark, X.safe_cast("s", "int", strict=False), "s string", ("1.7x",)) is None
    assert _one(spark, X.strict_cast("x", "decimal(18,3)"), "x double", (2.0005,)) is not None
    assert _one(spark, F.col("x").cast("decimal(18,3)"), "x double", (1.0005,)).__str__() == "1.001"
