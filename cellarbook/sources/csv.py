"""Comma-separated files with a header, written and read back without loss.

Spark's CSV defaults trim blanks on write and escape quotes with a
backslash; these options instead double inner quotes, keep every blank, and
tell a null (empty, unquoted) from an empty string (``""``). Reads always take
an explicit schema, so a SKU such as ``007`` is never turned into a number.
Output is a folder of part files, one per partition, written by the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    # An unquoted empty field is null; a quoted empty field ("") stays an empty
    # string. The parser reports the former as the null marker below, which
    # never occurs in text, and the latter as an empty value.
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    # Fields may hold line breaks; each part file is then read by one task.
    "multiLine": "true",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, by: str | None = None) -> None:
    """Write a header-first CSV folder, replacing earlier content; with ``by``, a folder in it for each value.

    Overwriting starts by removing the earlier files. Where readers must never
    miss them, write to a new folder through a ``Publication``.
    """
    if by:
        # Brings the rows of a value together, and splits a value that holds very many.
        df.hint("rebalance", by).write.partitionBy(by).mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    else:
        df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, damaged: str | None = None) -> DataFrame:
    """Read a CSV folder with an explicit schema; the header line supplies no types.

    A damaged row ends the job, unless ``damaged`` names a text column of the
    schema: then that column holds the row as stored, and is null for sound rows.
    """
    options = READ_OPTIONS | ({"mode": "PERMISSIVE", "columnNameOfCorruptRecord": damaged} if damaged else {})
    return spark.read.options(**options).schema(schema).csv(path)


MERGED_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("id_web", T.StringType()),
        T.StructField("nom_produit", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("chiffre_affaires", T.DoubleType()),
    ]
)

SCORED_SCHEMA = T.StructType([*MERGED_SCHEMA.fields, T.StructField("z_score", T.DoubleType())])

WEB_CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("id_web", T.StringType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("post_title", T.StringType()),
        T.StructField("post_type", T.StringType()),
    ]
)
