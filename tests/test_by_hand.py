"""Jobs on a small made-up shop, with results worked out by hand.

Ten products with one link and one post each. Prices are 10 euros give or take a
little, so that their mean is 10, their deviation 1 and the first one's score
exactly 2; the tenth has no price. Around them stand the rows that a job has to
keep, drop or count once: nulls, NaN, exact repeats and near misses.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from cellarbook.operators.revenue import revenue_in_cents
from cellarbook.plans import cleaning_jobs as cj
from cellarbook.plans import profiling_jobs as pj
from cellarbook.plans import quality_jobs as qj
from cellarbook.plans import revenue_jobs as rj
from cellarbook.plans.quality_jobs import Expectations

NAN, AT = math.nan, datetime(2026, 1, 15, 9)
PRICES = [12.0, 9.0, 9.0, 9.0, 11.0, 10.0, 10.0, 10.0, 10.0, NAN]
FROM = ("made.xlsx", AT, AT)
KINDS = {
    "erp_catalog": "product_id double, price double, stock_quantity long, stock_status string",
    "product_links": "product_id double, id_web string",
    "web_export": "post_id long, sku string, total_sales double, post_title string, post_type string, post_status string, post_modified timestamp",
}


def post(sku, sales, kind="product", title="wine"):
    return (1, sku, sales, title, kind, "publish", AT)


def shop(more_erp=(), more_web=()) -> dict[str, list[tuple]]:
    erp = [(float(i), p, 5, "instock") for i, p in enumerate(PRICES, 1)]
    links = [(float(i), f"s{i}") for i in range(1, 11)]
    web = [post(f"s{i}", {2: None, 3: NAN}.get(i, 1.0)) for i in range(1, 11)]
    return {
        "erp_catalog": [*erp, erp[0], (None, 5.0, 1, "x"), (NAN, 6.0, None, None), *more_erp],
        "product_links": [*links, links[0], (None, "s1"), (NAN, "s1"), (5.0, None), (77.0, ""), (1.4, "s1")],
        "web_export": [*web, web[0], post("s1", 1.0, "Product"), post("s1", 1.0, None), post(None, 4.0),
                       post("s1", -2.5, "attachment", "photo"), *more_web],
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def write(**more) -> str:
        base = str(tmp_path_factory.mktemp("shop"))
        for name, rows in shop(**more).items():
            kind = f"{KINDS[name]}, source_file string, extracted_at timestamp, loaded_at timestamp"
            spark.createDataFrame([(*r, *FROM) for r in rows], kind).write.parquet(f"{base}/{name}.parquet")
        return base

    return write


@pytest.fixture(scope="module")
def plain(folder):
    return folder()


@pytest.fixture(scope="module")
def flawed(folder):
    """Also a second price for product 1, one very dear product row, and a second version of post s4."""
    return folder(more_erp=[(1.0, 500.0, 5, "instock")], more_web=[post("s4", 2.0)])


def rows(df) -> list[str]:
    return sorted(repr(tuple(r)) for r in df.collect())


def same(df, want) -> None:
    assert rows(df) == sorted(map(repr, want))


def test_row_filters(spark, plain):
    made = shop()
    links, web, erp = made["product_links"], made["web_export"], made["erp_catalog"]
    same(cj.filter_not_null_job(spark, plain), [(*r, *FROM) for r in [*links[:11], links[14], links[15]]])
    same(cj.filter_is_null_job(spark, plain), [(*erp[11], *FROM), (*erp[12], *FROM)])
    same(cj.filter_equals_job(spark, plain), [(*r, *FROM) for r in [*web[:11], web[13]]])
    same(cj.project_rename_job(spark, plain), [(r[1], r[2], r[3], r[4]) for r in web])


def test_sql_over_a_view(spark, plain):
    want = [(f"s{i}", None if i in (2, 3) else 1.0, "wine", "product") for i in range(1, 11)]
    same(cj.sql_over_view_job(spark, plain), want)


def test_joined_catalogue_rows(spark, plain, flawed):
    want = [(i, None if p is NAN else p, 5, "instock", f"s{i}") for i, p in enumerate(PRICES, 1)]
    same(rj.inner_join_job(spark, plain), want)
    same(rj.inner_join_job(spark, flawed), [*want, (1, 500.0, 5, "instock", "s1")])


def test_whole_table_figures(spark, plain):
    same(rj.global_sum_job(spark, plain), [(12.5,)])
    same(rj.global_mean_job(spark, plain), [(10.0, 9)])
    same(rj.sample_stddev_job(spark, plain), [(1.0,)])
    same(pj.row_counts_job(spark, plain), [(15, 12, 14, 11, 13)])


def test_distinct_keys(spark, plain, flawed):
    same(pj.count_distinct_job(spark, plain), [(10, 10, 10, 10)])
    same(pj.count_distinct_job(spark, flawed), [(11, 10, 11, 10)])
    keys = [("erp_clean", "product_id"), ("web_clean", "id_web")]
    same(qj.check_unique_key_job(spark, plain), [(*k, 10, 10, True) for k in keys])
    same(qj.check_unique_key_job(spark, flawed), [(*k, 11, 10, False) for k in keys])


def test_a_score_of_exactly_two_is_ordinary(spark, plain, flawed):
    want = [(i, f"s{i}", p - 10, "at_or_below") for i, p in enumerate(PRICES[:9], 1)]
    same(rj.threshold_split_job(spark, plain), want)
    sides = rj.threshold_split_job(spark, flawed)
    assert [r.product_id for r in sides.where("side = 'above'").collect()] == [1] and sides.count() == 11
    # All rows, premium, ordinary, unscored, and whether all that is not premium is ordinary.
    same(qj.scalar_subquery_job(spark, plain), [(10, 0, 9, 1, False)])
    same(qj.scalar_subquery_job(spark, flawed), [(12, 1, 10, 1, False)])


def test_class_checks(spark, plain, flawed):
    expect = lambda n: Expectations(premium_rows=n)
    same(qj.check_class_count_job(spark, plain, expect(0)), [(0, 0, True)])
    same(qj.check_class_count_job(spark, flawed, expect(2)), [(1, 2, False)])
    # The product without a price is in neither class, which only this check sees.
    same(qj.check_class_remainder_job(spark, plain, expect(0)), [(9, 10, False)])
    same(qj.check_class_remainder_job(spark, plain, expect(1)), [(9, 9, True)])


def test_count_and_null_checks(spark, plain):
    got = qj.check_row_count_job(spark, plain, Expectations(erp_rows=10, web_rows=11, merged_rows=10))
    same(got, [("erp_clean", 10, 10, True), ("web_clean", 10, 11, False), ("merged", 10, 10, True)])
    full = [(c, 0, True) for c in ("product_id", "id_web", "total_sales")]
    same(qj.check_not_null_job(spark, plain), [*full, ("chiffre_affaires", 1, False)])


def test_money_rounds_halves_away_from_zero(spark, plain):
    values = [0.125, -0.125, 0.124, 2.0, None]
    merged = spark.createDataFrame([(1, "s", v) for v in values], "product_id int, id_web string, chiffre_affaires double")
    same(revenue_in_cents(merged).select("revenue_cents"), [(0.13,), (-0.13,), (0.12,), (2.0,), (None,)])
    revenue = [12.0, 0.0, 0.0, 9.0, 11.0, 10.0, 10.0, 10.0, 10.0, None]
    same(rj.round_money_job(spark, plain), [(i, f"s{i}", v, v) for i, v in enumerate(revenue, 1)])
