"""Product documents: reference SQL and absent versus null fields."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterbox.plans import products as P
from meterbox.plans import products_sql as S
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name", ["brand_prices", "product_fields_export", "product_docs_quarantine",
                                  "product_field_drift"])
def test_matches_reference_sql(spark, sf001, name):
    job = getattr(P, f"{name}_job")
    assert_same_rows(job(spark, sf001), duck(sf001), getattr(S, f"{name.upper()}_SQL"))


def test_absent_and_null_differ(spark, scratch_dir):
    # Bodies made up for the test, including one truncated body.
    docs = spark.createDataFrame([
        (1, '{"products": [{"brand": "Acme", "price": 2.005}, {"price": "3"}, {"brand": null, "price": "call"}]}'),
        (2, '{"products": [{"brand": "Acme", "price": 4}'),
        (3, '{"products": null}'),
        (4, '[1, 2]'),
    ], "doc_id bigint, body string")
    fields = {(r["doc_id"], r["item_index"]): (r["brand"], r["price"])
              for r in P.export_product_fields(spark, docs, ["brand", "price"],
                                               f"{scratch_dir}/json").collect()}
    assert fields == {(1, 0): ("Acme", "2.005"), (1, 1): ("N/A", "3"), (1, 2): (None, "call")}
    prices = {r["brand"]: (r["avg_price"], r["products"]) for r in P.brand_prices(docs).collect()}
    assert prices == {"Acme": (2.01, 1), "N/A": (3.0, 1), None: (None, 1)}
    assert sorted(r["doc_id"] for r in P.quarantine_bodies(
        docs.withColumn("fetched_at", docs.doc_id)).collect()) == [2, 3, 4]


def test_only_whole_valid_bodies_count(spark):
    # Bodies made up for the test: broken ones, and one that repeats a key.
    bodies = ["{'products': [{'price': 1}]}", '{"products": [{"price": 1}]} more', '{"products": [{"price": 1}]}, "end": 1}',
              '{"products": [{"price": 1}]}]', "", None, '{"products": "x"}', ' {"products": [{"price": 5, "price": 7}, 3]} \n']
    docs = spark.createDataFrame([(i, b, None) for i, b in enumerate(bodies)], "doc_id long, body string, fetched_at date")
    assert [r.doc_id for r in P.products(docs).collect()] == [7, 7]
    assert sorted(r.doc_id for r in P.quarantine_bodies(docs).collect()) == list(range(7))
    assert [(r.brand, r.avg_price, r.products) for r in P.brand_prices(docs).collect()] == [("N/A", 7.0, 2)]


def test_price_must_be_a_whole_number_text(spark):
    texts = ["2", "2\n", " 2", "2.50", "1e2", "call", None]
    prices = spark.createDataFrame([(t,) for t in texts], "t string").select(P.price_value(F.col("t")).cast("double"))
    assert [r[0] for r in prices.collect()] == [2.0, None, None, 2.5, 100.0, None, None]


def test_field_changes_by_month(spark):
    # Responses made up for the test; no products arrived in March.
    rows = [("2024-01-05", '[{"a": 1, "b": null, "c": "x"}, {"a": "1"}, 7]'), ("2024-02-01", '[{"a": 2, "b": true, "B": {}}]'),
            ("2024-03-01", "[]"), ("2024-04-09", '[{"a": 2.5, "B": []}]')]
    docs = spark.createDataFrame([(i, f'{{"products": {p}}}', datetime.fromisoformat(d)) for i, (d, p) in enumerate(rows)],
                                 "doc_id long, body string, fetched_at timestamp_ntz")
    found = {(r.month.month, r.field): (r.products, r.types, r.change) for r in P.field_drift(docs).collect()}
    assert found == {
        (1, "a"): (2, "number,string", "new"), (1, "b"): (1, "", "new"), (1, "c"): (1, "string", "new"),
        (2, "a"): (1, "number", "retyped"), (2, "b"): (1, "boolean", "same"), (2, "B"): (1, "object", "new"),
        (2, "c"): (0, "", "vanished"), (4, "a"): (1, "number", "same"), (4, "b"): (0, "", "vanished"),
        (4, "B"): (1, "array", "retyped")}
