"""Running a Python function over the texts of a column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from cellarbook.session import ship_package
from cellarbook.sources.stored import stored

__all__ = ["fold_bucket", "spare_name", "stored", "text_function"]

# Texts turned into Python objects at a time; a batch itself holds at most
# spark.sql.execution.arrow.maxBytesPerBatch bytes.
SLICE = 512


def text_function(
    docs: DataFrame, kernel: Callable[[Iterable], Iterator], result: str, binary: bool = False
) -> Callable[[Column], Column]:
    """A column function that runs ``kernel`` in tasks.

    kernel gets the batch's texts (``str``, or ``bytes`` when ``binary``; None
    for null) and yields one value of the type ``result`` (DDL) per text, in
    order. The function is marked nondeterministic only so that the optimizer
    never evaluates it twice when its result is both filtered and returned.
    """
    ship_package(docs.sparkSession)
    spark_type: DataType = _parse_datatype_string(result)
    arrow_type = to_arrow_type(spark_type)

    def run(texts: pa.Array) -> pa.Array:
        if binary:
            texts = texts.cast(pa.binary())
        values = (v for i in range(0, len(texts), SLICE) for v in texts.slice(i, SLICE).to_pylist())
        return pa.array(list(kernel(values)), type=arrow_type)

    return F.arrow_udf(run, spark_type).asNondeterministic()


def spare_name(df: DataFrame, wish: str) -> str:
    """A name for a helper column that no column of ``df`` has, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def fold_bucket(key: Column, buckets: int) -> Column:
    """Stable bucket 0..buckets-1 of a row by the CRC-32 of its key as text (null counts as empty)."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % buckets
