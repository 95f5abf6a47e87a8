"""Revenue per joined row and in total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.money import EXACT, round_money, rounded_total, row_revenue, total_or_zero, units_or_zero
from cellarbook.operators.reconcile import bridge_join, respelled_links

# Columns of the joined revenue table, in order.
MERGED_COLUMNS = ["product_id", "id_web", "nom_produit", "price", "total_sales", "chiffre_affaires"]
TOTAL_COLUMN = "CA_Total_Euros"


def product_revenue(
    erp_clean: DataFrame,
    links_clean: DataFrame,
    web_clean: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per matched (catalogue row, link, web row) with its revenue.

    total_sales is the web units sold with a missing count read as 0;
    chiffre_affaires = price * total_sales, null when the price is missing.
    Identical output rows (catalogue rows differing only in stock) are kept.
    """
    joined = bridge_join(erp_clean, links_clean, web_clean, by)
    units = units_or_zero("total_sales")
    return joined.select(
        *by,
        "product_id",
        "id_web",
        F.col("post_title").alias("nom_produit"),
        "price",
        units.alias("total_sales"),
        row_revenue("price", "total_sales").alias("chiffre_affaires"),
    )


def hidden_revenue(erp_clean: DataFrame, links_clean: DataFrame, web_clean: DataFrame) -> DataFrame:
    """Links broken by spelling, with the revenue in cents that each would give: 0 when there is none."""
    broken = respelled_links(links_clean, web_clean)
    mended = broken.select("product_id", F.col("web_sku").alias("id_web")).distinct()
    revenue = (
        product_revenue(erp_clean, mended, web_clean)
        .groupBy("product_id", F.col("id_web").alias("web_sku"))
        .agg(rounded_total("chiffre_affaires").alias("hidden_revenue"))
    )
    return broken.join(revenue, ["product_id", "web_sku"], "left").select(
        "product_id", "id_web", "web_sku", F.coalesce("hidden_revenue", F.lit(0.0)).alias("hidden_revenue")
    )


def with_row_revenue(joined: DataFrame) -> DataFrame:
    """product_id, id_web, price, units (0 for missing), chiffre_affaires for bridge-join rows."""
    return joined.select(
        "product_id",
        "id_web",
        "price",
        units_or_zero("total_sales").alias("units"),
        row_revenue("price", "total_sales").alias("chiffre_affaires"),
    )


def revenue_total(merged: DataFrame, column: str = "chiffre_affaires") -> DataFrame:
    """One row: the exact sum of revenue rounded to cents, 0.0 for an empty table."""
    return merged.agg(rounded_total(column).alias(TOTAL_COLUMN))


def revenue_sum(merged: DataFrame, column: str = "chiffre_affaires") -> DataFrame:
    """One row: the exact, unrounded sum of revenue as a double, 0.0 when empty."""
    return merged.agg(total_or_zero(column).alias("total"))


def revenue_in_cents(merged: DataFrame) -> DataFrame:
    """Each joined row's revenue and the same rounded to cents."""
    return merged.select(
        "product_id",
        "id_web",
        "chiffre_affaires",
        round_money("chiffre_affaires").alias("revenue_cents"),
    )


def revenue_detail(merged: DataFrame) -> DataFrame:
    """The report's detail sheet: the six joined columns in order, repeated rows kept."""
    return merged.select(*MERGED_COLUMNS)


def top_products(merged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the highest revenue, with their share of all revenue.

    Per product: merged_rows, units, revenue (exact, in cents) and share =
    revenue / grand total (null when the total is 0); ordered by revenue, then
    product_id. Each partition keeps only its best ``k`` before the final
    merge, and the grand total is a one-row aggregate broadcast back.
    """
    per_product = merged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.sum(F.col("total_sales").cast(EXACT)).alias("_units"),
        F.coalesce(F.sum(F.col("chiffre_affaires").cast(EXACT)), F.lit(0).cast(EXACT)).alias("_revenue"),
    )
    grand = merged.agg(F.coalesce(F.sum(F.col("chiffre_affaires").cast(EXACT)), F.lit(0).cast(EXACT)).alias("_total"))
    top = per_product.orderBy(F.desc("_revenue"), F.asc("product_id")).limit(k)
    return top.crossJoin(F.broadcast(grand)).select(
        "product_id",
        "merged_rows",
        F.col("_units").cast("double").alias("units"),
        F.round(F.col("_revenue"), 2).cast("double").alias("revenue"),
        F.when(F.col("_total") != 0, F.round(F.col("_revenue") / F.col("_total"), 6)).cast("double").alias("share"),
    )
