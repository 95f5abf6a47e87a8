"""Jobs that keep state across extracts: latest-state tables and incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators.cleaning import clean_product_links
from cellarbook.operators.history import (
    catalog_versions,
    current_products,
    latest_catalog,
    latest_posts,
    post_versions,
    price_history,
    product_details,
)
from cellarbook.operators.revenue import MERGED_COLUMNS, product_revenue
from cellarbook.operators.scoring import classify
from cellarbook.operators.timeline import (
    merged_spans,
    premium_changes,
    revenue_by_time,
    revenue_corrections,
    revenue_movements,
)
from cellarbook.plans.incremental import IncrementalLoader, load_log_summary
from cellarbook.plans.sql import LIAISON_CLEAN_SQL, MERGED_SQL, SCORED_SQL, CLASSIFIED_SQL
from cellarbook.sources.raw import ERP_TABLE, WEB_TABLE, RawExtracts, read_table
from cellarbook.sources.state import KeyedStateTable
from cellarbook.sources.tables import Workspace


def upsert_latest(ws: Workspace, table: str, key: str, incoming: DataFrame, latest) -> DataFrame:
    """Merge ``incoming`` versions into ``table`` by ``key``, keeping each key's latest state.

    Only the key buckets the incoming rows touch are rewritten; applying the
    same extract again changes nothing.
    """
    state = KeyedStateTable(ws.spark, ws.path("state", table), key)
    merged = state.merge(incoming, latest)
    if not state.query():
        return merged
    ws.spark.sql(f"CREATE OR REPLACE VIEW {ws.qualified(table)} AS {state.query()}")
    return ws.table(table).drop("key_bucket")


LATEST_CATALOG_UPSERT_SQL = """
WITH v AS (
  SELECT DISTINCT CAST(product_id AS INTEGER) AS product_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         stock_quantity, stock_status, extracted_at
  FROM erp_catalog WHERE product_id IS NOT NULL AND NOT isnan(product_id)
)
SELECT * FROM v WHERE extracted_at = (SELECT max(extracted_at) FROM v w WHERE w.product_id = v.product_id)
"""


def latest_catalog_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every ERP extract into a catalogue table keyed by product, keeping the latest state."""
    ws = Workspace.fresh(spark, "catalog_upsert")
    incoming = catalog_versions(read_table(spark, base_dir, ERP_TABLE))
    return upsert_latest(ws, "catalog_latest", "product_id", incoming, latest_catalog)


LATEST_WEB_UPSERT_SQL = """
WITH v AS (
  SELECT DISTINCT post_id, sku, CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
         post_title, post_type, post_status, post_modified, extracted_at
  FROM web_export
), e AS (
  SELECT * FROM v WHERE extracted_at = (SELECT max(extracted_at) FROM v w WHERE w.post_id = v.post_id)
)
SELECT * FROM e WHERE post_modified = (SELECT max(post_modified) FROM e f WHERE f.post_id = e.post_id)
"""


def latest_web_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge every web export into a post table keyed by post number, keeping the latest version."""
    ws = Workspace.fresh(spark, "web_upsert")
    incoming = post_versions(read_table(spark, base_dir, WEB_TABLE))
    return upsert_latest(ws, "posts_latest", "post_id", incoming, latest_posts)


def latest_inputs(raw: RawExtracts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean-shaped catalogue, mapping and web tables built from the latest extract state."""
    erp = latest_catalog(catalog_versions(raw.erp)).drop("extracted_at")
    web = current_products(latest_posts(product_details(post_versions(raw.web))))
    return erp, clean_product_links(raw.links), web


MONTHLY_RUN_ON_LATEST_SQL = (
    "WITH "
    + ", ".join(
        [
            "erp_clean AS (SELECT product_id, price, stock_quantity, stock_status FROM ("
            + LATEST_CATALOG_UPSERT_SQL
            + "))",
            "posts AS (" + LATEST_WEB_UPSERT_SQL + ")",
            "web_clean AS (SELECT DISTINCT sku AS id_web, total_sales, post_title, post_type FROM posts "
            "WHERE sku IS NOT NULL AND post_type = 'product')",
            "liaison_clean AS (" + LIAISON_CLEAN_SQL + ")",
            "merged AS (" + MERGED_SQL + ")",
            "scored AS (" + SCORED_SQL + ")",
            "classified AS (" + CLASSIFIED_SQL + ")",
        ]
    )
    + " SELECT * FROM classified"
)


def monthly_run_on_latest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, scores and classes over the latest catalogue and web state only."""
    erp, links, web = latest_inputs(RawExtracts.read(spark, base_dir))
    return classify(product_revenue(erp, links, web)).select(*MERGED_COLUMNS, "z_score", "price_class")


def landing_schedule(raw: RawExtracts) -> list[int]:
    """Run times (epoch microseconds) of a monthly load: one day after each extract was taken.

    One value per distinct extract time, so the list stays as short as the
    number of extracts however large the tables grow.
    """
    times = None
    for df in raw.by_name().values():
        t = df.select(F.unix_micros("extracted_at").alias("t")).distinct()
        times = t if times is None else times.unionByName(t)
    day = 24 * 3600 * 1_000_000
    return sorted(r["t"] + day for r in times.distinct().collect())


def incremental_extract_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw extracts run after run (monthly, then a final catch-up run); return the load log."""
    ws = Workspace.fresh(spark, "incremental")
    raw = RawExtracts.read(spark, base_dir)
    loader = IncrementalLoader(spark, ws.path("clean"))
    for as_of in landing_schedule(raw):
        loader.run(raw, as_of)
    loader.run(raw)
    return load_log_summary(loader.load_log())


PRICE_HISTORY_SQL = """
WITH prices AS (
  SELECT DISTINCT CAST(product_id AS INTEGER) AS product_id, extracted_at,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price
  FROM erp_catalog WHERE product_id IS NOT NULL AND NOT isnan(product_id)
), ranges AS (
  SELECT product_id, extracted_at,
         lead(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS valid_to,
         lag(extracted_at) OVER (PARTITION BY product_id ORDER BY extracted_at) AS previous
  FROM (SELECT DISTINCT product_id, extracted_at FROM prices)
)
SELECT p.product_id, p.extracted_at, p.price, r.valid_to,
       NOT EXISTS (SELECT 1 FROM prices q
                   WHERE q.product_id = p.product_id AND q.extracted_at = r.previous
                     AND q.price IS NOT DISTINCT FROM p.price) AS price_changed
FROM prices p JOIN ranges r ON p.product_id = r.product_id AND p.extracted_at = r.extracted_at
"""


def price_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogue price with the extract it was seen in, its validity end and whether it changed."""
    return price_history(catalog_versions(read_table(spark, base_dir, ERP_TABLE)))


# State as of each catalogue extract time, as common table expressions.
AS_OF_STATE_CTES = """
WITH ts AS (SELECT DISTINCT extracted_at AS as_of FROM erp_catalog),
ev AS (
  SELECT DISTINCT CAST(product_id AS INTEGER) AS product_id,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price, stock_quantity, stock_status, extracted_at
  FROM erp_catalog WHERE product_id IS NOT NULL AND NOT isnan(product_id)
),
erp_t AS (
  SELECT ts.as_of, ev.product_id, ev.price FROM ts JOIN ev ON ev.extracted_at =
    (SELECT max(e2.extracted_at) FROM ev e2 WHERE e2.product_id = ev.product_id AND e2.extracted_at <= ts.as_of)
),
pv AS (
  SELECT DISTINCT post_id, sku, CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
         post_title, post_type, post_status, post_modified, extracted_at
  FROM web_export
),
pe AS (
  SELECT ts.as_of, pv.* FROM ts JOIN pv ON pv.extracted_at =
    (SELECT max(p2.extracted_at) FROM pv p2 WHERE p2.post_id = pv.post_id AND p2.extracted_at <= ts.as_of)
),
pm AS (
  SELECT * FROM pe WHERE post_modified =
    (SELECT max(p3.post_modified) FROM pe p3 WHERE p3.post_id = pe.post_id AND p3.as_of = pe.as_of)
),
web_t AS (
  SELECT DISTINCT as_of, sku AS id_web, total_sales, post_title, post_type FROM pm
  WHERE sku IS NOT NULL AND post_type = 'product'
),
links_t AS (
  SELECT DISTINCT ts.as_of, CAST(l.product_id AS INTEGER) AS product_id, l.id_web
  FROM ts JOIN product_links l ON l.extracted_at <= ts.as_of
  WHERE l.product_id IS NOT NULL AND NOT isnan(l.product_id) AND l.id_web IS NOT NULL
),
merged_t AS (
  SELECT e.as_of, e.product_id, w.id_web, e.price, w.total_sales
  FROM erp_t e JOIN links_t l ON e.as_of = l.as_of AND e.product_id = l.product_id
  JOIN web_t w ON w.as_of = l.as_of AND w.id_web = l.id_web
)
"""

REVENUE_BY_EXTRACT_SQL = AS_OF_STATE_CTES + """
SELECT ts.as_of, count(m.as_of) AS merged_rows,
       CAST(round(COALESCE(sum(CAST(m.price * COALESCE(m.total_sales, 0) AS DECIMAL(38,10))), 0), 2) AS DOUBLE)
         AS revenue
FROM ts LEFT JOIN merged_t m ON m.as_of = ts.as_of GROUP BY ts.as_of
"""

PREMIUM_CHANGES_SQL = AS_OF_STATE_CTES.rstrip() + """,
stats AS (SELECT as_of, avg(price) AS mean, stddev_samp(price) AS sd, count(price) AS n FROM merged_t GROUP BY as_of),
scored AS (
  SELECT m.as_of, m.product_id,
         CASE WHEN s.n >= 2 AND s.sd <> 0 AND m.price IS NOT NULL THEN round((m.price - s.mean) / s.sd, 9) END AS z
  FROM merged_t m JOIN stats s ON m.as_of = s.as_of
),
per AS (
  SELECT as_of, product_id,
         CASE WHEN bool_or(z > 2) THEN 'premium' WHEN count(z) > 0 THEN 'ordinary' ELSE 'unscored' END AS status
  FROM scored GROUP BY as_of, product_id
),
lagged AS (
  SELECT *, lag(status) OVER (PARTITION BY product_id ORDER BY as_of) AS previous_status,
            lag(as_of) OVER (PARTITION BY product_id ORDER BY as_of) AS previous_as_of
  FROM per
)
SELECT product_id, previous_as_of, previous_status, as_of, status FROM lagged
WHERE previous_status IS NOT NULL AND status <> previous_status
"""


def extract_times(raw: RawExtracts) -> list[int]:
    """Catalogue extract times (epoch microseconds): one per extract, so a short list."""
    return sorted(r[0] for r in raw.erp.select(F.unix_micros("extracted_at").alias("t")).distinct().collect())


def premium_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose premium status changed between their appearances at consecutive extract times."""
    raw = RawExtracts.read(spark, base_dir)
    times = extract_times(raw)
    return premium_changes(merged_spans(raw.erp, raw.links, raw.web, times), times)


def revenue_by_extract_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue at each catalogue extract time, on the catalogue, shop and mapping as they stood then."""
    raw = RawExtracts.read(spark, base_dir)
    times = extract_times(raw)
    return revenue_by_time(merged_spans(raw.erp, raw.links, raw.web, times), times)


REVENUE_MOVEMENTS_SQL = AS_OF_STATE_CTES.rstrip() + """,
steps AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS earlier FROM ts),
pairs AS (
  SELECT as_of, product_id, id_web,
         round(COALESCE(sum(CAST(price * COALESCE(total_sales, 0) AS DECIMAL(38,10))), 0), 2) AS revenue
  FROM merged_t GROUP BY as_of, product_id, id_web
),
compared AS (
  SELECT s.as_of AS extracted_at, k.product_id, k.id_web, COALESCE(b.revenue, 0) AS was, COALESCE(a.revenue, 0) AS became
  FROM steps s CROSS JOIN (SELECT DISTINCT product_id, id_web FROM pairs) k
  LEFT JOIN pairs b ON b.as_of = s.earlier AND b.product_id = k.product_id AND b.id_web = k.id_web
  LEFT JOIN pairs a ON a.as_of = s.as_of AND a.product_id = k.product_id AND a.id_web = k.id_web
  WHERE s.earlier IS NOT NULL
)
SELECT extracted_at, product_id, id_web, CAST(was AS DOUBLE) AS revenue_before, CAST(became AS DOUBLE) AS revenue_after,
       CAST(became - was AS DOUBLE) AS movement
FROM compared WHERE was <> became
"""


def revenue_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every product and SKU whose revenue changed, appeared or vanished between catalogue extracts."""
    raw = RawExtracts.read(spark, base_dir)
    times = extract_times(raw)
    return revenue_movements(merged_spans(raw.erp, raw.links, raw.web, times), times)


# How long after an extract time its report is made: later rows come too late for it.
REPORT_DELAY_HOURS = 24


def _revenue_ctes(name: str, landed: str) -> str:
    """Each pair's revenue at each report time, from the rows that meet the condition ``landed`` on their landing time."""
    return f"""
ev_{name} AS (
  SELECT ts.as_of, CAST(product_id AS INTEGER) AS product_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         stock_quantity, stock_status, extracted_at
  FROM erp_catalog JOIN ts ON extracted_at <= as_of AND {landed} WHERE NOT isnan(product_id) GROUP BY ALL
),
pv_{name} AS (
  SELECT ts.as_of, post_id, sku, CASE WHEN isnan(total_sales) THEN NULL ELSE total_sales END AS total_sales,
         post_title, post_type, extracted_at, post_modified
  FROM web_export JOIN ts ON extracted_at <= as_of AND {landed} GROUP BY ALL
),
erp_{name} AS (SELECT * FROM ev_{name} QUALIFY rank() OVER (PARTITION BY as_of, product_id ORDER BY extracted_at DESC) = 1),
web_{name} AS (
  SELECT DISTINCT as_of, sku AS id_web, total_sales, post_title FROM (
    SELECT * FROM pv_{name}
    QUALIFY rank() OVER (PARTITION BY as_of, post_id ORDER BY extracted_at DESC, post_modified DESC) = 1
  ) WHERE sku IS NOT NULL AND post_type = 'product'
),
links_{name} AS (
  SELECT DISTINCT as_of, CAST(product_id AS INTEGER) AS product_id, id_web
  FROM product_links JOIN ts ON extracted_at <= as_of AND {landed} WHERE NOT isnan(product_id) AND id_web IS NOT NULL
),
{name} AS (
  SELECT as_of, product_id, id_web,
         round(COALESCE(sum(CAST(price * COALESCE(total_sales, 0) AS DECIMAL(38,10))), 0), 2) AS revenue
  FROM erp_{name} JOIN links_{name} USING (as_of, product_id) JOIN web_{name} USING (as_of, id_web) GROUP BY ALL
)"""


REPORT_CORRECTIONS_SQL = f"""
WITH ts AS (SELECT DISTINCT extracted_at AS as_of FROM erp_catalog),
{_revenue_ctes("reported", f"loaded_at <= as_of + INTERVAL {REPORT_DELAY_HOURS} HOUR")},
{_revenue_ctes("corrected", "true")}
SELECT as_of AS report_time, product_id, id_web, CAST(COALESCE(r.revenue, 0) AS DOUBLE) AS revenue_reported,
       CAST(COALESCE(c.revenue, 0) AS DOUBLE) AS revenue_corrected,
       CAST(COALESCE(c.revenue, 0) - COALESCE(r.revenue, 0) AS DOUBLE) AS correction
FROM reported r FULL JOIN corrected c USING (as_of, product_id, id_web)
WHERE COALESCE(r.revenue, 0) <> COALESCE(c.revenue, 0)
"""


def report_corrections_job(spark: SparkSession, base_dir: str, delay_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Lines of the monthly revenue reports that are wrong by now, because rows they should count landed too late."""
    raw = RawExtracts.read(spark, base_dir)
    times = extract_times(raw)
    in_time = F.greatest("extracted_at", F.col("loaded_at") - F.make_dt_interval(hours=F.lit(delay_hours)))
    reported = merged_spans(raw.erp, raw.links, raw.web, times, seen=in_time)
    return revenue_corrections(reported, merged_spans(raw.erp, raw.links, raw.web, times), times)
