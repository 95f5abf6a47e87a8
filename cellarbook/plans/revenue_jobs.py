"""Jobs over the joined revenue rows and their price scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.keys import nan_to_null
from cellarbook.functions.money import exact_sum, total_or_zero
from cellarbook.operators.reconcile import bridge_join, inner_join
from cellarbook.operators.revenue import (
    MERGED_COLUMNS,
    revenue_in_cents,
    revenue_total,
    top_products,
    with_row_revenue,
)
from cellarbook.operators.scoring import class_summary, threshold_split, with_z_score
from cellarbook.plans.sql import with_stages
from cellarbook.plans.stages import Stages
from cellarbook.sources.csv import write_csv
from cellarbook.sources.tables import Workspace

INNER_JOIN_SQL = with_stages(
    """
SELECT e.product_id, e.price, e.stock_quantity, e.stock_status, l.id_web
FROM erp_clean e JOIN liaison_clean l ON e.product_id = l.product_id
""",
    upto="liaison_clean",
)


def inner_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean catalogue rows matched to their links on the integer key."""
    s = Stages.read(spark, base_dir)
    return inner_join(s.erp_clean, s.liaison_clean)


BRIDGE_JOIN_SQL = with_stages(
    """
SELECT e.product_id, l.id_web, e.price, e.stock_quantity, e.stock_status, w.total_sales, w.post_title
FROM erp_clean e
JOIN liaison_clean l ON e.product_id = l.product_id
JOIN web_clean w ON l.id_web = w.id_web
""",
    upto="liaison_clean",
)


def bridge_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows through the mapping to web product rows."""
    s = Stages.read(spark, base_dir)
    return bridge_join(s.erp_clean, s.liaison_clean, s.web_clean)


ROW_REVENUE_SQL = with_stages(
    """
SELECT e.product_id, l.id_web, e.price,
       COALESCE(w.total_sales, 0.0) AS units,
       e.price * COALESCE(w.total_sales, 0.0) AS chiffre_affaires
FROM erp_clean e
JOIN liaison_clean l ON e.product_id = l.product_id
JOIN web_clean w ON l.id_web = w.id_web
""",
    upto="liaison_clean",
)


def row_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each bridge-join row, missing units counting as zero."""
    s = Stages.read(spark, base_dir)
    return with_row_revenue(
        bridge_join(s.erp_clean, s.liaison_clean, s.web_clean)
    )


PRODUCT_REVENUE_SQL = with_stages("SELECT * FROM merged", upto="merged")


def product_revenue_job(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Join the three clean tables, compute row revenue and publish table merged."""
    ws = workspace or Workspace.fresh(spark, "product_revenue")
    return ws.save("merged", Stages.read(spark, base_dir).merged)


REVENUE_TOTAL_SQL = with_stages(
    """
SELECT CAST(round(COALESCE(SUM(CAST(chiffre_affaires AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS CA_Total_Euros
FROM merged
""",
    upto="merged",
)


def revenue_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grand total of revenue over all joined rows, rounded to cents."""
    return revenue_total(Stages.read(spark, base_dir).merged)


ROUND_MONEY_SQL = with_stages(
    "SELECT product_id, id_web, chiffre_affaires, round(chiffre_affaires, 2) + 0.0 AS revenue_cents FROM merged",
    upto="merged",
)


def round_money_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each joined row's revenue rounded to cents."""
    return revenue_in_cents(Stages.read(spark, base_dir).merged)


GLOBAL_SUM_SQL = """
SELECT CAST(COALESCE(SUM(CAST(total_sales AS DECIMAL(38,10))), 0) AS DOUBLE) AS total_units
FROM web_export WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)
"""


def global_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total units sold over the whole web export (exact, order independent)."""
    web = Stages.read(spark, base_dir).raw.web
    return web.agg(total_or_zero(nan_to_null("total_sales")).alias("total_units"))


GLOBAL_MEAN_SQL = with_stages(
    "SELECT avg(price) AS mean_price, count(price) AS priced_rows FROM erp_clean",
    upto="erp_clean",
)


def global_mean_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean clean catalogue price and the number of priced rows.

    The sum is a decimal, so the mean does not depend on the order in which partial sums are merged.
    """
    erp = Stages.read(spark, base_dir).erp_clean
    return erp.agg(
        (exact_sum("price").cast("double") / F.nullif(F.count("price"), F.lit(0))).alias("mean_price"),
        F.count("price").alias("priced_rows"),
    )


SAMPLE_STDDEV_SQL = with_stages(
    "SELECT stddev_samp(price) AS stddev_price FROM erp_clean", upto="erp_clean"
)


def sample_stddev_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of clean catalogue prices (divisor n - 1)."""
    erp = Stages.read(spark, base_dir).erp_clean
    return erp.agg(F.stddev_samp("price").alias("stddev_price"))


Z_SCORE_SQL = with_stages(
    """
SELECT e.product_id, e.price,
       CASE WHEN s.n >= 2 AND s.sd <> 0 AND e.price IS NOT NULL
            THEN round((e.price - s.mean) / s.sd, 9) END AS z_score
FROM erp_clean e,
     (SELECT avg(price) AS mean, stddev_samp(price) AS sd, count(price) AS n FROM erp_clean) s
""",
    upto="erp_clean",
)


def z_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean catalogue price standardised against all clean catalogue prices."""
    erp = Stages.read(spark, base_dir).erp_clean
    return with_z_score(erp).select("product_id", "price", "z_score")


PRICE_CLASSIFICATION_SQL = with_stages("SELECT * FROM classified")


def price_classification(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None
) -> tuple[Workspace, DataFrame]:
    """Score the joined rows, replace table merged by its scored version, stage the class files."""
    ws = workspace or Workspace.fresh(spark, "price_classification")
    s = Stages.read(spark, base_dir)
    ws.save("merged", s.merged)
    scored = ws.replace("merged", lambda merged: with_z_score(merged).select(*MERGED_COLUMNS, "z_score"))
    classified = scored.withColumn(
        "price_class",
        F.when(F.col("z_score") > 2, F.lit("premium")).when(F.col("z_score") <= 2, F.lit("ordinary")),
    )
    write_csv(scored.where(F.col("z_score") > 2), ws.path("work", "vins_premium"))
    write_csv(scored.where(F.col("z_score") <= 2), ws.path("work", "vins_ordinaires"))
    return ws, classified


def price_classification_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every joined row with its price z-score and class (premium above 2, ordinary at or below)."""
    return price_classification(spark, base_dir)[1]


THRESHOLD_SPLIT_SQL = with_stages(
    """
SELECT product_id, id_web, z_score, CASE WHEN z_score > 2 THEN 'above' ELSE 'at_or_below' END AS side
FROM scored WHERE z_score IS NOT NULL
""",
    upto="scored",
)


def threshold_split_job(spark: SparkSession, base_dir: str, threshold: float = 2.0) -> DataFrame:
    """Scored rows labelled above / at_or_below the threshold; unscored rows left out."""
    return threshold_split(Stages.read(spark, base_dir).scored, threshold)


PRICE_CLASS_SUMMARY_SQL = with_stages(
    """
SELECT COALESCE(price_class, 'unscored') AS price_class, count(*) AS rows,
       CAST(round(COALESCE(SUM(CAST(chiffre_affaires AS DECIMAL(38,10))), 0), 2) AS DOUBLE) AS revenue,
       min(price) AS min_price, max(price) AS max_price
FROM classified GROUP BY 1
"""
)


def price_class_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, revenue and price range of each price class."""
    return class_summary(Stages.read(spark, base_dir).scored)


TABLE_REPLACE_SQL = with_stages("SELECT * FROM scored", upto="scored")


def table_replace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create table merged, replace it by its own rows with z_score added, scan the result."""
    ws = Workspace.fresh(spark, "table_replace")
    ws.save("merged", Stages.read(spark, base_dir).merged)
    ws.replace("merged", lambda merged: with_z_score(merged).select(*MERGED_COLUMNS, "z_score"))
    return ws.table("merged")


TOP_REVENUE_PRODUCTS_SQL = with_stages(
    """
SELECT p.product_id, p.merged_rows, CAST(p.units AS DOUBLE) AS units,
       CAST(round(p.revenue, 2) AS DOUBLE) AS revenue,
       CAST(CASE WHEN t.total <> 0 THEN round(p.revenue / t.total, 6) END AS DOUBLE) AS share
FROM (SELECT product_id, count(*) AS merged_rows, sum(CAST(total_sales AS DECIMAL(38,10))) AS units,
             COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) AS revenue
      FROM merged GROUP BY product_id) p,
     (SELECT COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) AS total FROM merged) t
ORDER BY p.revenue DESC, p.product_id LIMIT 20
""",
    upto="merged",
)


def top_revenue_products_job(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The products with the highest revenue and their share of the grand total."""
    return top_products(Stages.read(spark, base_dir).merged, k)
