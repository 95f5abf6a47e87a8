"""Profiles and audits of the raw and clean tables.

All of these are grouped aggregates, which Spark runs as a partial aggregate
per input partition followed by a shuffle of the partial results only, so a
hot group (one SKU holding a tenth of the export) is collapsed before it
crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.keys import int_key, is_missing, is_whole
from cellarbook.functions.text import normal_title
from cellarbook.operators.cleaning import PRODUCT_POST_TYPE, web_products
from cellarbook.operators.scoring import ordinary, premium
from cellarbook.session import ship_package


def web_row_counts(raw_web: DataFrame) -> DataFrame:
    """All rows and the rows matching each filter of the shop cleaning."""
    is_product = F.col("post_type") == F.lit(PRODUCT_POST_TYPE)
    return raw_web.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_product).alias("product_rows"),
        F.count_if(F.col("sku").isNotNull()).alias("sku_rows"),
        F.count_if(web_products(raw_web)).alias("kept_rows"),
        F.count_if(~is_missing("total_sales")).alias("sales_rows"),
    )


def key_counts(erp_clean: DataFrame, web_clean: DataFrame) -> DataFrame:
    """Rows and exact distinct keys of the clean catalogue and clean web tables."""
    erp = erp_clean.agg(F.count(F.lit(1)).alias("erp_rows"), F.count_distinct("product_id").alias("erp_keys"))
    web = web_clean.agg(F.count(F.lit(1)).alias("web_rows"), F.count_distinct("id_web").alias("web_keys"))
    return erp.crossJoin(web)


def catalog_key_conflicts(erp_clean: DataFrame) -> DataFrame:
    """Products with several clean rows: versions, price range and distinct stock values."""
    return (
        erp_clean.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("stock_quantity").alias("stock_variants"),
        )
        .where(F.col("versions") > 1)
    )


def fractional_keys(raw: DataFrame, table_name: str) -> DataFrame:
    """Raw keys that are not whole numbers, their rounded key and whether it collides."""
    present = raw.where(~is_missing("product_id"))
    fractional = (
        present.where(~is_whole("product_id"))
        .groupBy(F.col("product_id").alias("raw_product_id"))
        .agg(F.count(F.lit(1)).alias("raw_rows"))
        .withColumn("product_id", int_key("raw_product_id"))
    )
    whole = present.where(is_whole("product_id")).select(F.col("product_id").alias("_whole")).distinct()
    return fractional.join(whole, F.col("product_id").cast("double") == F.col("_whole"), "left").select(
        F.lit(table_name).alias("table_name"),
        "raw_product_id",
        "product_id",
        "raw_rows",
        F.col("_whole").isNotNull().alias("collides"),
    )


def post_type_profile(raw_web: DataFrame) -> DataFrame:
    """Per stored record type (null its own group): rows, SKUs, rows without SKU, kept or not."""
    return (
        raw_web.groupBy("post_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("sku").alias("skus"),
            F.count_if(F.col("sku").isNull()).alias("null_sku_rows"),
        )
        .withColumn("kept", F.coalesce(F.col("post_type") == F.lit(PRODUCT_POST_TYPE), F.lit(False)))
    )


def landing_delays(tables: Sequence[tuple[str, DataFrame]], allowed_hours: float = 24.0) -> DataFrame:
    """Per (table, extract file): rows on time, rows later than the allowed delay, largest delay in hours."""
    allowed_micros = int(round(allowed_hours * 3600 * 1_000_000))
    stacked = None
    for name, df in tables:
        part = df.select(
            F.lit(name).alias("table_name"),
            "source_file",
            (F.unix_micros("loaded_at") - F.unix_micros("extracted_at")).alias("_delay"),
        )
        stacked = part if stacked is None else stacked.unionByName(part)
    late = F.col("_delay") > F.lit(allowed_micros)
    return stacked.groupBy("table_name", "source_file").agg(
        F.count_if(~late).alias("on_time_rows"),
        F.count_if(late).alias("late_rows"),
        (F.max("_delay") / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
    )


def approx_distinct_per_file(raw_web: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per export file: exact row count and a HyperLogLog++ estimate of distinct SKUs."""
    return raw_web.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("sku", rsd).alias("approx_skus"),
    )


def approx_quantiles(df: DataFrame, column: str, fractions: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per fraction: a value whose rank is within n / accuracy of the exact quantile rank."""
    qs = [float(f) for f in fractions]
    values = F.percentile_approx(F.col(column), F.array(*[F.lit(f) for f in qs]), accuracy)
    fractions_col = F.array(*[F.lit(f) for f in qs])
    return (
        df.where(F.col(column).isNotNull())
        .agg(values.alias("_values"))
        .select(F.posexplode("_values").alias("_pos", column))
        .select(F.element_at(fractions_col, F.col("_pos") + 1).alias("quantile"), column)
    )


def title_variants(web_clean: DataFrame) -> DataFrame:
    """SKUs whose titles collapse to fewer spelling-insensitive forms than stored forms."""
    ship_package(web_clean.sparkSession)
    titles = web_clean.where(F.col("post_title").isNotNull()).select("id_web", "post_title").distinct()
    # Most SKUs have one title and need no Python.
    several = web_clean.groupBy("id_web").agg(F.min("post_title").alias("_a"), F.max("post_title").alias("_z"))
    return (
        titles.join(several.where("_a <> _z").select("id_web"), "id_web", "left_semi")
        .withColumn("_normal", normal_title("post_title"))
        .groupBy("id_web")
        .agg(F.count(F.lit(1)).alias("stored_titles"), F.count_distinct("_normal").alias("normal_titles"))
        .where(F.col("normal_titles") < F.col("stored_titles"))
    )


def class_row_counts(scored: DataFrame) -> DataFrame:
    """One row: merged, premium, ordinary and unscored row counts of the scored table."""
    return scored.agg(
        F.count(F.lit(1)).alias("merged"),
        F.count_if(premium()).alias("premium"),
        F.count_if(ordinary()).alias("ordinary"),
        F.count_if(F.col("z_score").isNull()).alias("unscored"),
    )
