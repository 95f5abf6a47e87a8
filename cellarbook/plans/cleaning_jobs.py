"""Jobs over the raw extracts and the cleaning stage.

Each job takes the Spark session and the folder holding the raw tables and
returns a DataFrame. Jobs that publish a stage table write it into a fresh
workspace under the session's shared folder and return a scan of what was
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.keys import int_key, is_missing
from cellarbook.functions.money import units_or_zero
from cellarbook.operators.cleaning import (
    clean_catalog,
    clean_product_links,
    clean_web_products,
    filter_equals,
    filter_is_null,
    filter_not_null,
    project_web_columns,
)
from cellarbook.plans.sql import ERP_CLEAN_SQL, LIAISON_CLEAN_SQL, WEB_CLEAN_SQL
from cellarbook.sources.raw import ERP_TABLE, LINKS_TABLE, WEB_TABLE, read_table
from cellarbook.sources.tables import Workspace

CLEAN_CATALOG_SQL = ERP_CLEAN_SQL
CLEAN_WEB_PRODUCTS_SQL = WEB_CLEAN_SQL
CLEAN_PRODUCT_LINKS_SQL = LIAISON_CLEAN_SQL


def clean_catalog_job(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean the ERP catalogue and publish it as table erp_clean."""
    ws = workspace or Workspace.fresh(spark, "clean_catalog")
    return ws.save("erp_clean", clean_catalog(read_table(spark, base_dir, ERP_TABLE)))


def clean_web_products_job(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean the web export to product posts and publish it as table web_clean."""
    ws = workspace or Workspace.fresh(spark, "clean_web")
    return ws.save("web_clean", clean_web_products(read_table(spark, base_dir, WEB_TABLE)))


def clean_product_links_job(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Clean the key mapping and publish it as table liaison_clean."""
    ws = workspace or Workspace.fresh(spark, "clean_links")
    return ws.save("liaison_clean", clean_product_links(read_table(spark, base_dir, LINKS_TABLE)))


FILTER_NOT_NULL_SQL = """
SELECT * FROM product_links
WHERE product_id IS NOT NULL AND NOT isnan(product_id) AND id_web IS NOT NULL
"""


def filter_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mapping rows with both keys present; every column kept, repeats kept."""
    return filter_not_null(read_table(spark, base_dir, LINKS_TABLE), ["product_id", "id_web"])


FILTER_IS_NULL_SQL = "SELECT * FROM erp_catalog WHERE product_id IS NULL OR isnan(product_id)"


def filter_is_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows without a product key, for inspection."""
    return filter_is_null(read_table(spark, base_dir, ERP_TABLE), "product_id")


FILTER_EQUALS_SQL = "SELECT * FROM web_export WHERE post_type = 'product'"


def filter_equals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web export rows of record type exactly 'product'."""
    return filter_equals(read_table(spark, base_dir, WEB_TABLE), "post_type", "product")


PROJECT_RENAME_SQL = """
SELECT sku AS id_web, total_sales, post_title AS nom_produit, post_type FROM web_export
"""


def project_rename_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The web columns the joined output uses, renamed and ordered."""
    return project_web_columns(read_table(spark, base_dir, WEB_TABLE))


DISTINCT_ROWS_SQL = "SELECT DISTINCT sku, total_sales, post_title, post_type FROM web_export"


def distinct_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (sku, total_sales, post_title, post_type) of the web export."""
    return read_table(spark, base_dir, WEB_TABLE).select("sku", "total_sales", "post_title", "post_type").distinct()


CAST_INT_KEY_SQL = """
SELECT DISTINCT product_id AS raw_product_id, CAST(product_id AS INTEGER) AS product_id
FROM (SELECT product_id FROM erp_catalog UNION ALL SELECT product_id FROM product_links)
WHERE product_id IS NOT NULL AND NOT isnan(product_id)
"""


def cast_int_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw product key of catalogue and mapping with its rounded 32-bit key."""
    keys = (
        read_table(spark, base_dir, ERP_TABLE)
        .select("product_id")
        .unionByName(read_table(spark, base_dir, LINKS_TABLE).select("product_id"))
        .where(~is_missing("product_id"))
        .distinct()
    )
    return keys.select(F.col("product_id").alias("raw_product_id"), int_key("product_id").alias("product_id"))


COALESCE_DEFAULT_SQL = """
SELECT post_id, sku,
       CASE WHEN total_sales IS NULL OR isnan(total_sales) THEN 0.0 ELSE total_sales END AS total_sales
FROM web_export
"""


def coalesce_default_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web export units sold with a missing count read as zero."""
    return read_table(spark, base_dir, WEB_TABLE).select(
        "post_id", "sku", units_or_zero("total_sales").alias("total_sales")
    )


# The shop cleaning statement, as run against the raw export registered as a view.
WEB_CLEANING_STATEMENT = """
SELECT DISTINCT sku AS id_web, nanvl(total_sales, CAST(NULL AS DOUBLE)) AS total_sales, post_title, post_type
FROM raw_web
WHERE sku IS NOT NULL AND post_type = 'product'
"""
SQL_OVER_VIEW_SQL = WEB_CLEAN_SQL


def sql_over_view_job(spark: SparkSession, base_dir: str, view_name: str = "raw_web") -> DataFrame:
    """Register the raw web export as a view and run the cleaning statement in SQL."""
    read_table(spark, base_dir, WEB_TABLE).createOrReplaceTempView(view_name)
    return spark.sql(WEB_CLEANING_STATEMENT.replace("raw_web", view_name))


TABLE_CREATE_SCAN_SQL = ERP_CLEAN_SQL


def table_create_scan_job(spark: SparkSession, base_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Create table erp_clean (failing if it exists) and scan it back."""
    ws = workspace or Workspace.fresh(spark, "create_scan")
    ws.create("erp_clean", clean_catalog(read_table(spark, base_dir, ERP_TABLE)))
    return ws.table("erp_clean")
