"""One master product for all keys of both key systems that the mapping ties together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.operators.components import connected_components


def _product(key: Column) -> Column:
    """A catalogue key as a node; products come before SKUs, in the order of their numbers."""
    return F.struct(F.lit(0).alias("side"), key.alias("product_id"), F.lit("").alias("sku"))


def _sku(key: Column) -> Column:
    return F.struct(F.lit(1).alias("side"), F.lit(0).alias("product_id"), key.alias("sku"))


def product_master(erp_clean: DataFrame, links_clean: DataFrame, web_clean: DataFrame) -> DataFrame:
    """(side, key, master_id, members) for every catalogue key and web SKU.

    Keys that a chain of links connects, however long, form a group: master_id is
    its smallest product_id and members the number of its keys. A product without a
    link is its own master, an SKU without one has none.
    """
    product, sku = _product(F.col("product_id")), _sku(F.col("id_web"))
    nodes = [df.select(node.alias("node")) for df, node in (
        (erp_clean, product), (links_clean, product), (web_clean, sku), (links_clean, sku)
    )]
    keys = nodes[0].union(nodes[1]).union(nodes[2]).union(nodes[3]).distinct()
    # The smallest node of a group with a link is its smallest product.
    roots = connected_components(links_clean.select(product.alias("u"), sku.alias("v")))
    rooted = keys.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    sizes = rooted.groupBy("root").agg(F.count("*").alias("members"))
    is_product = F.col("node.side") == 0
    return rooted.join(sizes, "root").select(
        F.when(is_product, "product").otherwise("sku").alias("side"),
        F.when(is_product, F.col("node.product_id").cast("string")).otherwise(F.col("node.sku")).alias("key"),
        F.when(F.col("root.side") == 0, F.col("root.product_id")).alias("master_id"),
        "members",
    )
