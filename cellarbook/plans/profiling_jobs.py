"""Profiling and audit jobs over the raw extracts and the stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.keys import is_missing
from cellarbook.operators import profiling as p
from cellarbook.operators.cleaning import PRODUCT_POST_TYPE
from cellarbook.operators.masters import product_master
from cellarbook.operators.reconcile import double_counted_sales, duplicate_groups, link_fanout, unmatched_keys
from cellarbook.operators.revenue import hidden_revenue
from cellarbook.plans.sql import with_stages
from cellarbook.plans.stages import Stages
from cellarbook.sources.raw import ERP_TABLE, LINKS_TABLE, WEB_TABLE, RawExtracts, read_table
from cellarbook.sources.tables import Workspace

ROW_COUNTS_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE post_type = 'product') AS product_rows,
       count(*) FILTER (WHERE sku IS NOT NULL) AS sku_rows,
       count(*) FILTER (WHERE sku IS NOT NULL AND post_type = 'product') AS kept_rows,
       count(*) FILTER (WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)) AS sales_rows
FROM web_export
"""


def row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web export rows, and the rows matching each cleaning filter."""
    return p.web_row_counts(read_table(spark, base_dir, WEB_TABLE))


COUNT_DISTINCT_SQL = with_stages(
    """
SELECT e.erp_rows, e.erp_keys, w.web_rows, w.web_keys
FROM (SELECT count(*) AS erp_rows, count(DISTINCT product_id) AS erp_keys FROM erp_clean) e,
     (SELECT count(*) AS web_rows, count(DISTINCT id_web) AS web_keys FROM web_clean) w
""",
    upto="liaison_clean",
)


def count_distinct_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and exact distinct keys of erp_clean and web_clean."""
    s = Stages.read(spark, base_dir)
    return p.key_counts(s.erp_clean, s.web_clean)


DUPLICATE_GROUPS_SQL = with_stages(
    "SELECT product_id, id_web, count(*) AS cnt FROM merged GROUP BY 1, 2 HAVING count(*) > 1",
    upto="merged",
)


def duplicate_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """(product_id, id_web) combinations occurring on several joined rows."""
    return duplicate_groups(Stages.read(spark, base_dir).merged, ["product_id", "id_web"])


CATALOG_KEY_CONFLICTS_SQL = with_stages(
    """
SELECT product_id, count(*) AS versions, min(price) AS min_price, max(price) AS max_price,
       count(DISTINCT stock_quantity) AS stock_variants
FROM erp_clean GROUP BY product_id HAVING count(*) > 1
""",
    upto="erp_clean",
)


def catalog_key_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products with several different clean rows."""
    return p.catalog_key_conflicts(Stages.read(spark, base_dir).erp_clean)


LINK_FANOUT_REPORT_SQL = with_stages(
    """
SELECT 'sku' AS side, id_web AS key, count(DISTINCT product_id) AS partners
FROM liaison_clean GROUP BY id_web HAVING count(DISTINCT product_id) > 1
UNION ALL
SELECT 'product', CAST(product_id AS VARCHAR), count(DISTINCT id_web)
FROM liaison_clean GROUP BY product_id HAVING count(DISTINCT id_web) > 1
""",
    upto="liaison_clean",
)


def link_fanout_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs mapped to several products and products mapped to several SKUs."""
    return link_fanout(Stages.read(spark, base_dir).liaison_clean)


UNMATCHED_KEYS_REPORT_SQL = with_stages(
    """
SELECT 'catalogue_without_link' AS category,
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM erp_clean
                              EXCEPT SELECT DISTINCT product_id FROM liaison_clean)) AS keys
UNION ALL SELECT 'link_without_catalogue',
       (SELECT count(*) FROM (SELECT DISTINCT product_id FROM liaison_clean
                              EXCEPT SELECT DISTINCT product_id FROM erp_clean))
UNION ALL SELECT 'link_without_web',
       (SELECT count(*) FROM (SELECT DISTINCT id_web FROM liaison_clean EXCEPT SELECT DISTINCT id_web FROM web_clean))
UNION ALL SELECT 'web_without_link',
       (SELECT count(*) FROM (SELECT DISTINCT id_web FROM web_clean EXCEPT SELECT DISTINCT id_web FROM liaison_clean))
""",
    upto="liaison_clean",
)


def unmatched_keys_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct clean keys each inner join drops, per side of the mapping."""
    s = Stages.read(spark, base_dir)
    return unmatched_keys(s.erp_clean, s.liaison_clean, s.web_clean)


FRACTIONAL_KEY_AUDIT_SQL = """
WITH keys AS (
  SELECT 'erp_catalog' AS table_name, product_id FROM erp_catalog
  UNION ALL SELECT 'product_links', product_id FROM product_links
), present AS (
  SELECT * FROM keys WHERE product_id IS NOT NULL AND NOT isnan(product_id)
), frac AS (
  SELECT table_name, product_id AS raw_product_id, CAST(product_id AS INTEGER) AS product_id, count(*) AS raw_rows
  FROM present WHERE product_id <> floor(product_id) GROUP BY 1, 2
), whole AS (
  SELECT DISTINCT table_name, product_id FROM present WHERE product_id = floor(product_id)
)
SELECT f.table_name, f.raw_product_id, f.product_id, f.raw_rows,
       EXISTS (SELECT 1 FROM whole w WHERE w.table_name = f.table_name AND w.product_id = f.product_id) AS collides
FROM frac f
"""


def fractional_key_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw keys that are not whole numbers, their rounded key, and whether that key is taken."""
    raw = RawExtracts.read(spark, base_dir)
    return p.fractional_keys(raw.erp, ERP_TABLE).unionByName(p.fractional_keys(raw.links, LINKS_TABLE))


POST_TYPE_PROFILE_SQL = """
SELECT post_type, count(*) AS rows, count(DISTINCT sku) AS skus,
       count(*) FILTER (WHERE sku IS NULL) AS null_sku_rows, COALESCE(post_type = 'product', false) AS kept
FROM web_export GROUP BY post_type
"""


def post_type_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web export by record type as stored, with what the product filter keeps."""
    return p.post_type_profile(read_table(spark, base_dir, WEB_TABLE))


LATE_ROW_REPORT_SQL = """
WITH stacked AS (
  SELECT 'erp_catalog' AS table_name, source_file, epoch_us(loaded_at) - epoch_us(extracted_at) AS d FROM erp_catalog
  UNION ALL SELECT 'product_links', source_file, epoch_us(loaded_at) - epoch_us(extracted_at) FROM product_links
  UNION ALL SELECT 'web_export', source_file, epoch_us(loaded_at) - epoch_us(extracted_at) FROM web_export
)
SELECT table_name, source_file,
       count(*) FILTER (WHERE d <= 86400000000) AS on_time_rows,
       count(*) FILTER (WHERE d > 86400000000) AS late_rows,
       max(d) / 3600000000.0 AS max_delay_hours
FROM stacked GROUP BY 1, 2
"""


def late_row_report_job(spark: SparkSession, base_dir: str, allowed_hours: float = 24.0) -> DataFrame:
    """Per raw table and extract file, rows landing later than the allowed delay."""
    raw = RawExtracts.read(spark, base_dir)
    return p.landing_delays(list(raw.by_name().items()), allowed_hours)


def approx_distinct_skus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per web export file: rows and an approximate count of distinct SKUs."""
    return p.approx_distinct_per_file(read_table(spark, base_dir, WEB_TABLE))


def approx_price_quantiles_job(
    spark: SparkSession, base_dir: str, fractions: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate median and upper percentiles of clean catalogue prices."""
    return p.approx_quantiles(Stages.read(spark, base_dir).erp_clean, "price", fractions)


def text_variant_titles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs whose clean titles differ only by Unicode form, case or blanks."""
    return p.title_variants(Stages.read(spark, base_dir).web_clean)


STAGE_ROW_COUNTS_SQL = with_stages(
    """
SELECT 'raw_erp' AS stage, count(*) AS rows FROM erp_catalog
UNION ALL SELECT 'raw_liaison', count(*) FROM product_links
UNION ALL SELECT 'raw_web', count(*) FROM web_export
UNION ALL SELECT 'erp_clean', count(*) FROM erp_clean
UNION ALL SELECT 'liaison_clean', count(*) FROM liaison_clean
UNION ALL SELECT 'web_clean', count(*) FROM web_clean
UNION ALL SELECT 'merged', count(*) FROM merged
UNION ALL SELECT 'premium', count(*) FROM classified WHERE price_class = 'premium'
UNION ALL SELECT 'ordinary', count(*) FROM classified WHERE price_class = 'ordinary'
UNION ALL SELECT 'unscored', count(*) FROM classified WHERE price_class IS NULL
"""
)


def stage_row_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of every stage, raw extracts to price classes."""
    s = Stages.read(spark, base_dir)

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("rows"))

    classes = p.class_row_counts(s.scored)
    class_rows = classes.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("stage"), F.col(c).alias("rows")) for c in ["merged", "premium", "ordinary", "unscored"]]
            )
        ).alias("r")
    ).select("r.*")
    out = count("raw_erp", s.raw.erp)
    for stage, df in [
        ("raw_liaison", s.raw.links),
        ("raw_web", s.raw.web),
        ("erp_clean", s.erp_clean),
        ("liaison_clean", s.liaison_clean),
        ("web_clean", s.web_clean),
    ]:
        out = out.unionByName(count(stage, df))
    return out.unionByName(class_rows)


# Reasons a raw row is dropped by the cleaning, checked in this order.
QUARANTINE_RULES = {
    ERP_TABLE: [("null_product_id", lambda: is_missing("product_id"))],
    LINKS_TABLE: [
        ("null_product_id", lambda: is_missing("product_id")),
        ("null_id_web", lambda: F.col("id_web").isNull()),
    ],
    WEB_TABLE: [
        ("null_sku", lambda: F.col("sku").isNull()),
        ("not_product", lambda: F.coalesce(F.col("post_type") != F.lit(PRODUCT_POST_TYPE), F.lit(True))),
    ],
}


def quarantined(df: DataFrame, table_name: str) -> DataFrame:
    """Raw rows the cleaning drops, with every column plus table_name and the first applying reason."""
    reason = None
    for name, rule in QUARANTINE_RULES[table_name]:
        reason = F.when(rule(), F.lit(name)) if reason is None else reason.when(rule(), F.lit(name))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).withColumn(
        "table_name", F.lit(table_name)
    )


NULL_KEY_QUARANTINE_SQL = """
SELECT table_name, reason, count(*) AS rows FROM (
  SELECT 'erp_catalog' AS table_name, 'null_product_id' AS reason FROM erp_catalog
   WHERE product_id IS NULL OR isnan(product_id)
  UNION ALL
  SELECT 'product_links', CASE WHEN product_id IS NULL OR isnan(product_id) THEN 'null_product_id' ELSE 'null_id_web' END
  FROM product_links WHERE product_id IS NULL OR isnan(product_id) OR id_web IS NULL
  UNION ALL
  SELECT 'web_export', CASE WHEN sku IS NULL THEN 'null_sku' ELSE 'not_product' END
  FROM web_export WHERE sku IS NULL OR post_type IS NULL OR post_type <> 'product'
) GROUP BY 1, 2
"""


def null_key_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every raw row the cleaning drops, with its reason; report rows per table and reason."""
    ws = Workspace.fresh(spark, "quarantine")
    raw = RawExtracts.read(spark, base_dir)
    counts = None
    for table_name, df in raw.by_name().items():
        written = ws.save(f"quarantine_{table_name}", quarantined(df, table_name))
        one = written.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


DOUBLE_COUNTED_SALES_SQL = with_stages(
    """
SELECT m.id_web, m.products, m.merged_rows,
       CAST(m.counted AS DOUBLE) AS counted_units, CAST(w.web AS DOUBLE) AS web_units,
       CAST(m.counted - w.web AS DOUBLE) AS excess_units, CAST(m.revenue AS DOUBLE) AS counted_revenue
FROM (SELECT id_web, count(DISTINCT product_id) AS products, count(*) AS merged_rows,
             sum(CAST(total_sales AS DECIMAL(38,10))) AS counted,
             sum(CAST(chiffre_affaires AS DECIMAL(38,10))) AS revenue
      FROM merged GROUP BY id_web HAVING count(DISTINCT product_id) > 1) m
JOIN (SELECT id_web, sum(CAST(COALESCE(total_sales, 0) AS DECIMAL(38,10))) AS web
      FROM web_clean GROUP BY id_web) w ON m.id_web = w.id_web
""",
    upto="merged",
)


def double_counted_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """SKUs linked to several products whose units the join counts more than once."""
    s = Stages.read(spark, base_dir)
    return double_counted_sales(s.merged, s.web_clean)


LINK_KEY_REPAIR_SQL = with_stages(
    """
SELECT b.product_id, b.id_web, b.web_sku,
       CAST(round(COALESCE((SELECT sum(CAST(e.price * COALESCE(w.total_sales, 0) AS DECIMAL(38,10)))
                            FROM erp_clean e, web_clean w
                            WHERE e.product_id = b.product_id AND w.id_web = b.web_sku), 0), 2) AS DOUBLE) AS hidden_revenue
FROM (SELECT DISTINCT l.product_id, l.id_web, w.id_web AS web_sku
      FROM liaison_clean l JOIN web_clean w
        ON regexp_replace(translate(trim(l.id_web, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '^([0-9]+)[.]0$', '\\1')
         = regexp_replace(translate(trim(w.id_web, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                          '^([0-9]+)[.]0$', '\\1')
      WHERE l.id_web NOT IN (SELECT id_web FROM web_clean)) b
WHERE NOT EXISTS (SELECT 1 FROM liaison_clean k WHERE k.product_id = b.product_id AND k.id_web = b.web_sku)
""",
    upto="merged",
)


def link_key_repair_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping SKUs that miss their web product by spelling only, and the revenue that hides."""
    s = Stages.read(spark, base_dir)
    return hidden_revenue(s.erp_clean, s.liaison_clean, s.web_clean)


PRODUCT_MASTER_SQL = with_stages(
    """
SELECT * FROM (
  WITH RECURSIVE edges AS (
    SELECT 'product' AS side, CAST(product_id AS VARCHAR) AS key, 'sku' AS other_side, id_web AS other FROM liaison_clean
    UNION SELECT 'sku', id_web, 'product', CAST(product_id AS VARCHAR) FROM liaison_clean
  ),
  reached(side, key, other_side, other) AS (
    SELECT side, key, side, key FROM (
      SELECT 'product' AS side, CAST(product_id AS VARCHAR) AS key FROM erp_clean
      UNION SELECT 'sku', id_web FROM web_clean UNION SELECT side, key FROM edges
    )
    UNION SELECT r.side, r.key, e.other_side, e.other FROM reached r JOIN edges e ON e.side = r.other_side AND e.key = r.other
  )
  SELECT side, key, min(CASE WHEN other_side = 'product' THEN TRY_CAST(other AS INTEGER) END) AS master_id, count(*) AS members
  FROM reached GROUP BY side, key
)
""",
    upto="liaison_clean",
)


def product_master_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master product of every catalogue key and web SKU that the mapping ties together."""
    s = Stages.read(spark, base_dir)
    return product_master(s.erp_clean, s.liaison_clean, s.web_clean)
