"""Joins between the ERP and web key systems, and key-multiplicity reports.

The mapping table reconciles two key systems, so its joins fan out: a SKU
linked to several products (such as a gift box sold under one SKU) matches
every web row of that SKU once per product. One SKU may carry a large share
of all web rows; adaptive execution splits its shuffle partition at run time, so
the joins are plain ones.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def inner_join(erp_clean: DataFrame, links_clean: DataFrame) -> DataFrame:
    """Catalogue rows matched to their SKUs on the integer key; unmatched rows drop out."""
    return erp_clean.join(links_clean, "product_id", "inner").select(
        "product_id", "price", "stock_quantity", "stock_status", "id_web"
    )


def bridge_join(
    erp_clean: DataFrame,
    links_clean: DataFrame,
    web_clean: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Catalogue -> mapping -> web product rows; repeated keys on any side multiply rows.

    SKUs compare exactly (case, blanks and leading zeros matter). Rows that
    differ in a ``by`` column never match.
    """
    erp_links = erp_clean.join(links_clean, [*by, "product_id"], "inner")
    joined = web_clean.join(erp_links, [*by, "id_web"], "inner")
    return joined.select(
        *by, "product_id", "id_web", "price", "stock_quantity", "stock_status", "total_sales", "post_title"
    )


def duplicate_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations occurring on more than one row, nulls grouping together, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).where(F.col("cnt") > 1)


def link_fanout(links_clean: DataFrame) -> DataFrame:
    """SKUs linked to several products and products linked to several SKUs, with partner counts."""
    skus = (
        links_clean.groupBy("id_web")
        .agg(F.count_distinct("product_id").alias("partners"))
        .where(F.col("partners") > 1)
        .select(F.lit("sku").alias("side"), F.col("id_web").alias("key"), "partners")
    )
    products = (
        links_clean.groupBy("product_id")
        .agg(F.count_distinct("id_web").alias("partners"))
        .where(F.col("partners") > 1)
        .select(F.lit("product").alias("side"), F.col("product_id").cast("string").alias("key"), "partners")
    )
    return skus.unionByName(products)


def unmatched_keys(erp_clean: DataFrame, links_clean: DataFrame, web_clean: DataFrame) -> DataFrame:
    """Distinct clean keys the inner joins drop, per side of the mapping (0 when none)."""

    def missing(left: DataFrame, right: DataFrame, key: str, only_left: str, only_right: str) -> DataFrame:
        sides = (
            left.select(key, F.lit(True).alias("_left"))
            .distinct()
            .join(right.select(key, F.lit(True).alias("_right")).distinct(), key, "full")
            .agg(F.count_if(F.col("_right").isNull()).alias("l"), F.count_if(F.col("_left").isNull()).alias("r"))
        )
        rows = [F.struct(F.lit(c).alias("category"), F.col(n).alias("keys")) for c, n in ((only_left, "l"), (only_right, "r"))]
        return sides.select(F.inline(F.array(*rows)))

    return missing(
        erp_clean, links_clean, "product_id", "catalogue_without_link", "link_without_catalogue"
    ).unionByName(missing(links_clean, web_clean, "id_web", "link_without_web", "web_without_link"))


def sku_spelling(sku: str) -> Column:
    """A SKU without outer spaces, in lower case (A to Z), and without '.0' after nothing but digits."""
    lower = F.translate(F.trim(sku), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lower, r"^([0-9]+)\.0\z", "$1")


def respelled_links(links_clean: DataFrame, web_clean: DataFrame) -> DataFrame:
    """Mapping pairs whose SKU is no web SKU but spelled like one: product_id, id_web and the web_sku meant.

    A web SKU that the product is already linked to is left out.
    """
    web_skus = web_clean.select(F.col("id_web").alias("web_sku")).distinct()
    unknown = links_clean.join(web_skus, F.col("id_web") == F.col("web_sku"), "left_anti")
    linked = links_clean.select("product_id", F.col("id_web").alias("web_sku"))
    return (
        unknown.withColumn("_spelling", sku_spelling("id_web"))
        .join(web_skus.withColumn("_spelling", sku_spelling("web_sku")), "_spelling")
        .select("product_id", "id_web", "web_sku")
        .join(linked, ["product_id", "web_sku"], "left_anti")
        .select("product_id", "id_web", "web_sku")
    )


def double_counted_sales(merged: DataFrame, web_clean: DataFrame) -> DataFrame:
    """SKUs whose joined rows come from several products, with the units and revenue counted twice.

    Per such SKU: products (distinct product_id), merged_rows, counted_units
    (units over its joined rows), web_units (units over its clean web rows,
    each counted once, missing as 0), excess_units = counted_units - web_units,
    and counted_revenue (revenue over its joined rows).
    """
    per_sku = (
        merged.groupBy("id_web")
        .agg(
            F.count_distinct("product_id").alias("products"),
            F.count(F.lit(1)).alias("merged_rows"),
            F.sum(F.col("total_sales").cast("decimal(38,10)")).alias("_counted"),
            F.sum(F.col("chiffre_affaires").cast("decimal(38,10)")).alias("_revenue"),
        )
        .where(F.col("products") > 1)
    )
    web_units = web_clean.groupBy("id_web").agg(
        F.sum(F.coalesce(F.col("total_sales"), F.lit(0.0)).cast("decimal(38,10)")).alias("_web")
    )
    return per_sku.join(web_units, "id_web", "inner").select(
        "id_web",
        "products",
        "merged_rows",
        F.col("_counted").cast("double").alias("counted_units"),
        F.col("_web").cast("double").alias("web_units"),
        (F.col("_counted") - F.col("_web")).cast("double").alias("excess_units"),
        F.col("_revenue").cast("double").alias("counted_revenue"),
    )
