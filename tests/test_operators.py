"""Operators on small hand-built inputs with nulls, repeats, unmatched keys and edge values."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellarbook.functions.keys import int_key
from cellarbook.operators import quality as q
from cellarbook.operators.cleaning import clean_catalog, clean_product_links, clean_web_products
from cellarbook.operators.reconcile import bridge_join, duplicate_groups
from cellarbook.operators.revenue import product_revenue, revenue_total
from cellarbook.operators.scoring import classify, split, with_z_score

ERP_SCHEMA = "product_id double, price double, stock_quantity bigint, stock_status string"
LINK_SCHEMA = "product_id double, id_web string"
WEB_SCHEMA = "sku string, total_sales double, post_title string, post_type string"

# Made-up dirty extracts: repeats, null keys, unmatched keys, a fractional key.
DIRTY_ERP = [
    (1.0, 10.0, 5, "instock"),
    (1.0, 10.0, 5, "instock"),
    (2.0, 20.5, 0, "outofstock"),
    (3.0, 8.0, 2, "instock"),
    (4.0, 15.0, 1, "instock"),
    (5.0, 30.0, 1, "instock"),
    (6.0, 12.0, 3, "instock"),
    (6.7, 9.0, 4, "instock"),
    (None, 99.0, 1, "instock"),
]
DIRTY_LINKS = [
    (1.0, "101"), (1.0, "101"), (2.0, "A-2"), (3.0, "007"), (4.0, None),
    (6.0, "106"), (7.0, "107"), (None, "108"), (9.0, "109"),
]
DIRTY_WEB = [
    ("101", 3.0, "Rouge", "product"),
    ("101", 3.0, "Rouge", "product"),
    ("101", 3.0, "Rouge", "attachment"),
    ("A-2", 2.0, 'Rosé, "été"', "product"),
    ("007", None, "Blanc", "product"),
    ("106", 4.0, "Photo", "attachment"),
    ("107", 1.0, "Brut", "product"),
    ("109", 5.0, "Orphelin", "product"),
    (None, 9.0, "Sans clé", "product"),
    ("110", 1.0, "Casse", "Product"),
    ("111", 1.0, "Sans type", None),
]


@pytest.fixture(scope="module")
def dirty(spark):
    erp = spark.createDataFrame(DIRTY_ERP, ERP_SCHEMA)
    links = spark.createDataFrame(DIRTY_LINKS, LINK_SCHEMA)
    web = spark.createDataFrame(DIRTY_WEB, WEB_SCHEMA)
    return clean_catalog(erp), clean_product_links(links), clean_web_products(web)


def test_cleaning_counts(dirty):
    erp, links, web = dirty
    assert (erp.count(), links.count(), web.count()) == (7, 6, 5)
    assert sorted(r[0] for r in erp.select("product_id").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_merged_rows_and_total(dirty):
    merged = product_revenue(*dirty)
    got = sorted(tuple(r) for r in merged.collect())
    assert got == [
        (1, "101", "Rouge", 10.0, 3.0, 30.0),
        (2, "A-2", 'Rosé, "été"', 20.5, 2.0, 41.0),
        (3, "007", "Blanc", 8.0, 0.0, 0.0),
        (7, "107", "Brut", 9.0, 1.0, 9.0),
    ]
    assert revenue_total(merged).collect()[0][0] == 80.0
    assert classify(merged).where(F.col("price_class") == "premium").count() == 0


def test_cleaning_is_idempotent(dirty):
    erp, links, web = dirty
    again = clean_catalog(erp.withColumn("product_id", F.col("product_id").cast("double")))
    assert sorted(again.collect()) == sorted(erp.collect())
    web_again = clean_web_products(web.withColumnRenamed("id_web", "sku"))
    assert sorted(web_again.collect()) == sorted(web.collect())


def test_extra_link_multiplies_rows(spark, dirty):
    erp, links, web = dirty
    more = links.unionByName(spark.createDataFrame([(5, "101")], "product_id int, id_web string"))
    merged = product_revenue(erp, more, web)
    assert merged.count() == 5
    assert revenue_total(merged).collect()[0][0] == 170.0


@pytest.mark.parametrize(
    "raw,expected",
    [(2.5, 2), (3.5, 4), (2.7, 3), (-2.7, -3), (-2.5, -2), (1204.5, 1204), (1203.8, 1204)],
)
def test_int_key_rounds_half_to_even(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "k double")
    assert df.select(int_key("k")).collect()[0][0] == expected


def test_int_key_text_and_overflow(spark):
    df = spark.createDataFrame([("12.0",), ("2.5",)], "k string")
    assert [r[0] for r in df.select(int_key("k", "string")).collect()] == [12, 2]
    with pytest.raises(PySparkException):
        spark.createDataFrame([(3e9,)], "k double").select(int_key("k")).collect()
    with pytest.raises(PySparkException, match="malformed product key"):
        spark.createDataFrame([("abc",)], "k string").select(int_key("k", "string")).collect()


def test_negative_price_gives_negative_revenue(spark):
    from cellarbook.functions.money import row_revenue

    df = spark.createDataFrame([(-5.0, 2.0)], "price double, total_sales double")
    assert df.select(row_revenue("price", "total_sales")).collect()[0][0] == -10.0


def test_nan_key_dropped_and_nan_sales_zero(spark):
    erp = spark.createDataFrame([(float("nan"), 1.0, 1, "x"), (1.0, float("nan"), 1, "x")], ERP_SCHEMA)
    rows = clean_catalog(erp).collect()
    assert len(rows) == 1 and rows[0]["price"] is None
    web = spark.createDataFrame([("s", float("nan"), "t", "product")], WEB_SCHEMA)
    assert clean_web_products(web).collect()[0]["total_sales"] is None


def test_null_price_gives_null_revenue(spark, dirty):
    erp, links, web = dirty
    erp = erp.withColumn("price", F.when(F.col("product_id") == 2, None).otherwise(F.col("price")))
    merged = product_revenue(erp, links, web)
    assert revenue_total(merged).collect()[0][0] == 39.0
    results = q.evaluate(q.totals_gate(39.0), {"merged": merged})
    assert [r["passed"] for r in results.orderBy("position").collect()] == [True, False, True]


def test_empty_total_is_zero(spark):
    empty = spark.createDataFrame([], "chiffre_affaires double")
    assert revenue_total(empty).collect()[0][0] == 0.0
    results = q.evaluate(q.totals_gate(80.0), {"merged": empty.withColumn("total_sales", F.lit(1.0))})
    assert not results.where("position = 3").collect()[0]["passed"]


def test_tolerance_bound_is_strict(spark):
    merged = spark.createDataFrame([(80.0, 1.0)], "chiffre_affaires double, total_sales double")
    assert not q.check_control_total(merged, 80.01, 0.01).collect()[0]["passed"]
    assert q.check_control_total(merged, 80.009, 0.01).collect()[0]["passed"]


def _scores(spark, prices):
    df = spark.createDataFrame([(float(p),) for p in prices], "price double")
    return [r["z_score"] for r in with_z_score(df).collect()]


def test_z_scores(spark):
    scores = _scores(spark, [10] * 9 + [100])
    assert max(scores) == pytest.approx(2.846049894, abs=1e-9)
    assert _scores(spark, [12, 9, 9, 10, 10, 10, 10])[0] == 2.0
    assert _scores(spark, [5]) == [None]
    assert _scores(spark, [7, 7, 7]) == [None, None, None]
    assert min(_scores(spark, [100] * 9 + [10])) == pytest.approx(-2.846049894, abs=1e-9)


def test_split_leaves_unscored_rows_out(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (3.0,)], "z_score double")
    above, below = split(df)
    assert above.count() == 1 and below.count() == 2


def test_scores_do_not_depend_on_partitioning(spark):
    prices = [12, 9, 9, 10, 10, 10, 10] * 50
    df = spark.createDataFrame([(float(p),) for p in prices], "price double")
    one = sorted(r[0] for r in with_z_score(df.coalesce(1)).collect())
    many = sorted(r[0] for r in with_z_score(df.repartition(7)).collect())
    assert one == many


def test_duplicate_groups_group_nulls_together(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "product_id int, id_web string")
    assert [tuple(r) for r in duplicate_groups(df, ["product_id", "id_web"]).collect()] == [(1, None, 2)]
    report = q.check_unique_composite(df, ["product_id", "id_web"]).collect()[0]
    assert (report["duplicated_groups"], report["duplicated_rows"], report["passed"]) == (1, 2, False)


def test_disjoint_check_with_overlapping_conditions(spark):
    df = spark.createDataFrame([(1.5,), (3.0,)], "z_score double")
    r = q.check_classes_disjoint(df, F.col("z_score") > 1, F.col("z_score") <= 2).collect()[0]
    assert (r["overlap_rows"], r["passed"]) == (1, False)


def test_gate_reports_all_and_raises_first(spark, dirty):
    erp, _, web = dirty
    erp = erp.unionByName(erp.limit(1).withColumn("stock_quantity", F.lit(6).cast("bigint")))
    gate = q.cleaning_gate(7, 5)
    results = q.evaluate(gate, {"erp_clean": erp, "web_clean": web})
    assert [r["passed"] for r in results.orderBy("position").collect()] == [False, True, False, True]
    with pytest.raises(q.GateFailure, match="Doublons dans erp_clean"):
        q.enforce(gate, results)
    assert q.verdict(gate, {"erp_clean": erp, "web_clean": web}).collect()[0][0] == (
        "ERREUR TEST: Doublons dans erp_clean"
    )


def test_hot_sku_is_split_at_run_time(spark):
    """Made-up rows, half of them under one SKU: its partition is split and the result is whole."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sku = "CASE WHEN id % 2 = 0 THEN 'BOX' ELSE 'S' || id END"
        web = spark.range(0, 40_000, 1, 8).selectExpr(
            f"{sku} AS id_web", "double(id) AS total_sales", "uuid() AS post_title", "'product' AS post_type"
        )
        keys = spark.createDataFrame([(i, 5.0, 1, "instock") for i in range(4)],
                                     "product_id int, price double, stock_quantity long, stock_status string")
        links = spark.createDataFrame([(0, "BOX"), (1, "BOX"), (2, "S1"), (3, "S39999")], "product_id int, id_web string")
        joined = bridge_join(keys, links, web)
        assert len(joined.collect()) == 2 * 20_000 + 2
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_late_rows_boundary(spark):
    from datetime import datetime, timedelta

    from cellarbook.operators.profiling import landing_delays

    t0 = datetime(2026, 3, 15, 9)
    rows = [
        ("erp_2026-03-15.xlsx", t0, t0 + timedelta(hours=24)),
        ("erp_2026-03-15.xlsx", t0, t0 + timedelta(hours=24, microseconds=1)),
        ("erp_2026-03-15.xlsx", t0, t0 + timedelta(days=40)),
        ("erp_2026-04-15.xlsx", t0, t0),
    ]
    df = spark.createDataFrame(rows, "source_file string, extracted_at timestamp, loaded_at timestamp")
    got = {r["source_file"]: (r["on_time_rows"], r["late_rows"], r["max_delay_hours"])
           for r in landing_delays([("erp_catalog", df)]).collect()}
    assert got == {"erp_2026-03-15.xlsx": (1, 2, 960.0), "erp_2026-04-15.xlsx": (1, 0, 0.0)}
