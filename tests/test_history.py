"""Latest-state upserts, incremental loads and streaming ingestion across restarts."""

from __future__ import annotations

import os
import re
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cellarbook.operators.cleaning import clean_catalog, clean_product_links, clean_web_products
from cellarbook.plans.incremental import IncrementalLoader
from cellarbook.sources.raw import RawExtracts


def _sorted(df):
    return sorted(str(tuple(r)) for r in df.collect())


def _micros(ts: datetime) -> int:
    return int(ts.timestamp() * 1_000_000)


def test_incremental_load_equals_full_clean(spark, odd_dir):
    raw = RawExtracts.read(spark, odd_dir)
    loader = IncrementalLoader(spark, tempfile.mkdtemp(prefix="cellarbook-incr-"))
    bounds = raw.erp.agg(F.min("loaded_at"), F.max("loaded_at")).collect()[0]
    start, end = _micros(bounds[0]), _micros(bounds[1])
    step = (end - start) // 3
    for as_of in (start + step, start + 2 * step):
        loader.run(raw, as_of)
    state = loader.run(raw)
    assert state["run"] == 3
    assert _sorted(loader.table("erp_clean")) == _sorted(clean_catalog(raw.erp))
    assert _sorted(loader.table("liaison_clean")) == _sorted(clean_product_links(raw.links))
    assert _sorted(loader.table("web_clean")) == _sorted(clean_web_products(raw.web))
    log = loader.load_log().groupBy("table_name").agg(F.sum("raw_rows")).collect()
    totals = {r[0]: r[1] for r in log}
    assert totals == {"erp_catalog": raw.erp.count(), "product_links": raw.links.count(), "web_export": raw.web.count()}
    again = loader.run(raw)
    assert again["high_water_mark"] == state["high_water_mark"]
    assert _sorted(loader.table("erp_clean")) == _sorted(clean_catalog(raw.erp))


def test_stopped_run_leaves_tables_and_mark(spark, sf_small):
    raw = RawExtracts.read(spark, sf_small)
    folder = tempfile.mkdtemp(prefix="cellarbook-incr-")
    loader = IncrementalLoader(spark, folder)
    first = loader.run(raw, _micros(raw.erp.agg(F.min("loaded_at")).collect()[0][0]) + 10**12)
    before = _sorted(loader.table("erp_clean"))
    # A stopped second run: its partitions are written but its state record is not.
    clean_catalog(raw.erp).write.mode("overwrite").parquet(f"{folder}/erp_clean/load_run={first['run'] + 1}")
    assert loader.last_state() == first
    assert _sorted(loader.table("erp_clean")) == before
    loader.run(raw)
    assert _sorted(loader.table("erp_clean")) == _sorted(clean_catalog(raw.erp))


def test_status_changes_between_times(spark):
    from cellarbook.operators.timeline import premium_changes

    t1, t2 = datetime(2026, 1, 15, 9), datetime(2026, 2, 15, 9)
    first = [(t1, t2, p, 100.0 if p == 10 else 10.0) for p in (1, 9, 10)] + [(t1, None, p, 10.0) for p in range(2, 9)]
    second = [(t2, None, 1, None), (t2, None, 9, 100.0), (t2, None, 10, 100.0)]
    spans = spark.createDataFrame(first + second, "since timestamp, until timestamp, product_id int, price double")
    got = sorted(str(tuple(r)) for r in premium_changes(spans, [_micros(t1), _micros(t2)]).collect())
    want = [(1, t1, "ordinary", t2, "unscored"), (10, t1, "premium", t2, "ordinary")]
    assert got == sorted(str(w) for w in want)
    assert premium_changes(spans, []).count() == 0


def test_spans_of_the_latest_versions(spark):
    from cellarbook.operators.timeline import latest_spans, united_spans

    # (key, extract, value, known since): made-up rows, some known late.
    rows = [
        ("a", 1, "x", 1), ("a", 1, "x", 5),  # delivered twice
        ("a", 1, "y", 2),  # the same extract, landed later
        ("a", 3, "z", 3), ("a", 2, "late", 3), ("a", 2, "later", 4),  # never the latest once known
        ("b", 1, None, 1), ("c", 1, "never", None),
    ]
    df = spark.createDataFrame(rows, "key string, extract int, value string, since int")
    spans = latest_spans(df, "key", ["extract"])
    got = {(r.key, r.value): (r.since, r.until) for r in spans.collect()}
    assert got == {("a", "x"): (1, 3), ("a", "y"): (2, 3), ("a", "z"): (3, None), ("b", None): (1, None)}
    held = [("k", 1, 3), ("k", 2, 4), ("k", 4, 5), ("k", 7, None), ("k", 8, 9), (None, 1, 2)]
    united = united_spans(spark.createDataFrame(held, "v string, since int, until int"), ["v"])
    assert sorted(map(repr, map(tuple, united.collect()))) == sorted(map(repr, [("k", 1, 5), ("k", 7, None), (None, 1, 2)]))


def test_no_plan_repeats_rows_by_time(spark, sf_small):
    """The number of joined rows does not depend on the number of extract times."""
    from cellarbook.operators.timeline import merged_spans
    from cellarbook.plans.history_jobs import extract_times

    raw = RawExtracts.read(spark, sf_small)
    times = extract_times(raw)
    few = merged_spans(raw.erp, raw.links, raw.web, times).count()
    between = sorted(times + [t + d for t in times for d in (1, 2, 3)])
    assert merged_spans(raw.erp, raw.links, raw.web, between).count() == few


def test_incremental_run_with_a_table_not_landed_yet(spark, sf_small):
    raw = RawExtracts.read(spark, sf_small)
    first_web = _micros(raw.web.agg(F.min("loaded_at")).collect()[0][0])
    first_erp = _micros(raw.erp.agg(F.min("loaded_at")).collect()[0][0])
    loader = IncrementalLoader(spark, tempfile.mkdtemp(prefix="cellarbook-incr-"))
    # The first run sees only what landed before the first web row: maybe nothing at all.
    loader.run(raw, min(first_web, first_erp) - 1)
    loader.run(raw)
    assert _sorted(loader.table("web_clean", raw)) == _sorted(clean_web_products(raw.web))
    assert _sorted(loader.table("erp_clean", raw)) == _sorted(clean_catalog(raw.erp))
