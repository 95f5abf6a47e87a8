"""Physical plans: filters and columns reach the scans, no Python or single-task steps in the hot path,
and the queries without an SQL statement checked against brute-force versions."""

from __future__ import annotations

import contextlib
import io
import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellarbook.functions.text import normal_form
from cellarbook.operators.profiling import approx_distinct_per_file, approx_quantiles, title_variants
from cellarbook.plans.stages import Stages


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def stages(spark, sf_mid):
    return Stages.read(spark, sf_mid)


def test_cleaning_pushes_filters_and_prunes_columns(stages):
    web_plan = plan_text(stages.web_clean)
    assert "PushedFilters: [IsNotNull(post_type), IsNotNull(sku), EqualTo(post_type,product)]" in web_plan
    assert "post_status" not in web_plan and "loaded_at" not in web_plan
    erp_plan = plan_text(stages.erp_clean)
    assert "IsNotNull(product_id)" in erp_plan and "source_file" not in erp_plan


def test_revenue_and_scores_stay_in_the_jvm(stages):
    for df in (stages.merged, stages.scored):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "Window" not in text
        assert "CartesianProduct" not in text


def test_scores_broadcast_one_row_statistics(stages):
    text = plan_text(stages.scored, "extended")
    assert "Window" not in text
    assert "stddev_samp" in text


def test_distinct_is_pre_aggregated_before_shuffle(stages):
    text = plan_text(stages.web_clean)
    assert text.count("HashAggregate") >= 2


def test_title_variants_match_brute_force(spark, stages):
    got = {r["id_web"]: (r["stored_titles"], r["normal_titles"]) for r in title_variants(stages.web_clean).collect()}
    titles = defaultdict(set)
    for r in stages.web_clean.where(F.col("post_title").isNotNull()).select("id_web", "post_title").collect():
        titles[r[0]].add(r[1])
    want = {}
    for sku, stored in titles.items():
        normal = {normal_form(t) for t in stored}
        if len(normal) < len(stored):
            want[sku] = (len(stored), len(normal))
    assert got == want and want


def test_approx_distinct_within_tolerance(spark, sf_mid):
    web = spark.read.parquet(os.path.join(sf_mid, "web_export.parquet"))
    approx = {r["source_file"]: (r["rows"], r["approx_skus"]) for r in approx_distinct_per_file(web).collect()}
    exact = {
        r["source_file"]: (r["rows"], r["skus"])
        for r in web.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("sku").alias("skus")).collect()
    }
    assert approx.keys() == exact.keys()
    for name, (rows, skus) in exact.items():
        got_rows, got_skus = approx[name]
        assert got_rows == rows
        assert abs(got_skus - skus) <= max(1, 0.1 * skus)


def test_approx_quantiles_rank_error(stages):
    prices = sorted(r[0] for r in stages.erp_clean.where(F.col("price").isNotNull()).select("price").collect())
    n = len(prices)
    got = {r["quantile"]: r["price"] for r in approx_quantiles(stages.erp_clean, "price", [0.5, 0.9, 0.99]).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, p in enumerate(prices) if p == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_revenue_over_time_is_compared_in_other_tasks_than_it_is_joined(spark):
    from cellarbook.operators.timeline import revenue_corrections, revenue_movements

    linked = spark.createDataFrame([], "product_id int, id_web string, price double, since timestamp, until timestamp")
    spans = linked.join(spark.createDataFrame([], "id_web string, total_sales double").hint("merge"), "id_web")
    for compared in (revenue_movements(spans, [0]), revenue_corrections(spans, spans, [0])):
        plan = plan_text(compared, "simple")
        after_join = plan[plan.index("Window") : plan.index("SortMergeJoin")]
        assert "Exchange hashpartitioning(product_id" in after_join
