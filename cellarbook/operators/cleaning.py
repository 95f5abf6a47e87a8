"""Cleaning of the three raw extracts into the clean stage tables.

Each cleaner is one narrow projection plus a ``distinct``: filters and the
column list reach the Parquet scan, and the distinct runs as a partial
aggregate per partition before its shuffle, so repeated rows (the bulk of the
dirt) are collapsed before they cross the network. Cleaning never keys on a
single column: rows that share a product key but differ elsewhere all stay, so
that the uniqueness gate can report them instead of having them hidden.
With ``by``, the raw rows of many runs are cleaned at once, each run on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.functions.keys import int_key, is_missing, nan_to_null

# Columns of the clean tables, in order.
ERP_CLEAN_COLUMNS = ["product_id", "price", "stock_quantity", "stock_status"]
WEB_CLEAN_COLUMNS = ["id_web", "total_sales", "post_title", "post_type"]
LINK_CLEAN_COLUMNS = ["product_id", "id_web"]

# The only record type the shop cleaning keeps, compared exactly.
PRODUCT_POST_TYPE = "product"


def _dtype(df: DataFrame, name: str) -> str:
    field = df.schema[name].dataType
    return "string" if isinstance(field, T.StringType) else "double"


def present(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when every listed column is present (not null, and not NaN for floating columns)."""
    cond = F.lit(True)
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            cond = cond & ~is_missing(name)
        else:
            cond = cond & F.col(name).isNotNull()
    return cond


def clean(
    df: DataFrame,
    columns: Sequence[Column | str],
    required: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Generic cleaner: drop rows missing a required value, filter, project, remove repeats."""
    cond = present(df, required)
    if where is not None:
        cond = cond & where
    return df.where(cond).select(*columns).distinct()


def key_column(df: DataFrame, name: str = "product_id", key_type: str = "int") -> Column:
    return int_key(name, _dtype(df, name), key_type).alias(name)


def clean_catalog(raw_erp: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ERP catalogue -> erp_clean(product_id int, price, stock_quantity, stock_status)."""
    return clean(
        raw_erp,
        [
            *by,
            key_column(raw_erp),
            nan_to_null("price").alias("price"),
            F.col("stock_quantity").cast("bigint").alias("stock_quantity"),
            F.col("stock_status").cast("string").alias("stock_status"),
        ],
        required=["product_id"],
    )


def web_products(raw_web: DataFrame) -> Column:
    """Rows the shop cleaning keeps: a SKU is present and the type is exactly 'product'."""
    return F.col("sku").isNotNull() & (F.col("post_type") == F.lit(PRODUCT_POST_TYPE))


def clean_web_products(raw_web: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Web export -> web_clean(id_web, total_sales, post_title, post_type), product posts only."""
    return clean(
        raw_web,
        [
            *by,
            F.col("sku").cast("string").alias("id_web"),
            nan_to_null("total_sales").alias("total_sales"),
            F.col("post_title"),
            F.col("post_type"),
        ],
        required=[],
        where=web_products(raw_web),
    )


def clean_product_links(raw_links: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Key mapping -> liaison_clean(product_id int, id_web); SKUs pass unchanged."""
    return clean(
        raw_links,
        [*by, key_column(raw_links), F.col("id_web").cast("string").alias("id_web")],
        required=["product_id", "id_web"],
    )


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is present; all columns kept, repeats kept."""
    return df.where(present(df, columns))


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is missing (null, or NaN for a floating column), for inspection."""
    return df.where(~present(df, [column]))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals the value exactly; a null never matches."""
    return df.where(F.col(column) == F.lit(value))


def project_web_columns(raw_web: DataFrame) -> DataFrame:
    """The web export columns the joined output uses, renamed: id_web, total_sales, nom_produit, post_type."""
    return raw_web.select(
        F.col("sku").alias("id_web"),
        F.col("total_sales"),
        F.col("post_title").alias("nom_produit"),
        F.col("post_type"),
    )
