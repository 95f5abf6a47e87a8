"""Incremental loading of newly landed raw rows into the clean tables.

Each run takes the raw rows that landed after the previous run's high-water
mark (late rows of old extracts included), cleans them, drops rows already in
the clean tables, and writes what is new into a partition ``load_run=<n>`` of
each clean table. The run becomes visible only when its state record
(run number, high-water mark) is renamed into place; readers take partitions
up to the last committed run. A run that stops midway therefore leaves the
tables and the mark as they were, and re-running it replaces its own partial
partitions. The union of committed partitions always equals a full clean of
everything loaded so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.operators.cleaning import clean_catalog, clean_product_links, clean_web_products
from cellarbook.sources.files import list_records, read_record, write_record
from cellarbook.sources.raw import ERP_TABLE, LINKS_TABLE, WEB_TABLE, RawExtracts

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("last_loaded", T.LongType()),
    ]
)

CLEANERS = {
    "erp_clean": (ERP_TABLE, clean_catalog),
    "liaison_clean": (LINKS_TABLE, clean_product_links),
    "web_clean": (WEB_TABLE, clean_web_products),
}


def _null_safe_equal(left: DataFrame, right: DataFrame):
    cond = None
    for c in left.columns:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def _null_safe_anti(new: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows of ``new`` not already in ``existing`` (nulls compare equal).

    The committed table only is large; a semi-join first keeps the few
    existing rows that match new ones (Spark broadcasts the new rows when its
    runtime size check allows), so the full table is scanned but not shuffled.
    """
    overlap = existing.join(new, _null_safe_equal(existing, new), "left_semi")
    return new.join(overlap, _null_safe_equal(new, overlap), "left_anti")


class IncrementalLoader:
    """Clean tables kept current by repeated runs over a growing raw landing area."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _state_dir(self) -> str:
        return f"{self.folder}/_state"

    def last_state(self) -> dict | None:
        names = list_records(self._state_dir())
        return read_record(f"{self._state_dir()}/{names[-1]}") if names else None

    def _committed(self, name: str, upto: int, schema: T.StructType | None = None) -> DataFrame | None:
        """Partitions of committed runs; with ``schema`` a table no run has written rows to reads as empty."""
        if upto < 1:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("load_run", T.IntegerType())]))
        return reader.parquet(f"{self.folder}/{name}").where(F.col("load_run") <= upto)

    def table(self, name: str, raw: RawExtracts | None = None) -> DataFrame | None:
        """A clean table as of the last committed run (``raw`` supplies its schema if it may be empty)."""
        state = self.last_state()
        if state is None:
            return None
        schema = None
        if raw is not None:
            source, cleaner = CLEANERS[name]
            schema = cleaner(raw.by_name()[source]).schema
        return self._committed(name, state["run"], schema).drop("load_run")

    def load_log(self) -> DataFrame | None:
        state = self.last_state()
        if state is None:
            return None
        return self._committed("load_log", state["run"], LOG_SCHEMA)

    def run(self, raw: RawExtracts, as_of: int | None = None) -> dict:
        """Load rows landed after the mark and, given ``as_of`` (epoch microseconds), not after it.

        Returns the committed state: run number and high-water mark (epoch microseconds).
        """
        state = self.last_state() or {"run": 0, "high_water_mark": None}
        run = state["run"] + 1
        mark = state["high_water_mark"]
        tables = raw.by_name()

        def landed(df: DataFrame) -> DataFrame:
            # Compared with constants, the landing time is filtered by the scan itself.
            if mark is not None:
                df = df.where(F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
            if as_of is not None:
                df = df.where(F.col("loaded_at") <= F.timestamp_micros(F.lit(as_of)))
            return df

        logs = None
        for table_name, df in tables.items():
            per_file = landed(df).groupBy("source_file").agg(
                F.count(F.lit(1)).alias("raw_rows"), F.max(F.unix_micros("loaded_at")).alias("last_loaded")
            )
            log = per_file.select(F.lit(table_name).alias("table_name"), "source_file", "raw_rows", "last_loaded")
            logs = log if logs is None else logs.unionByName(log)
        logs.write.mode("overwrite").parquet(f"{self.folder}/load_log/load_run={run}")
        written_log = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.folder}/load_log/load_run={run}")
        for name, (source, cleaner) in CLEANERS.items():
            fresh = cleaner(landed(tables[source]))
            existing = self._committed(name, run - 1, fresh.schema)
            if existing is not None:
                fresh = _null_safe_anti(fresh, existing.drop("load_run"))
            fresh.write.mode("overwrite").parquet(f"{self.folder}/{name}/load_run={run}")
        latest = written_log.agg(F.max("last_loaded")).collect()[0][0]
        new_mark = mark if latest is None else max(latest, mark or latest)
        new_state = {"run": run, "high_water_mark": new_mark}
        write_record(f"{self._state_dir()}/run-{run:08d}.json", new_state)
        return new_state


def load_log_summary(log: DataFrame) -> DataFrame:
    """Per (table, extract file): raw rows loaded in all runs, and the number of runs that took rows of it."""
    return log.groupBy("table_name", "source_file").agg(
        F.sum("raw_rows").cast("bigint").alias("raw_rows"),
        F.count_distinct("load_run").alias("runs"),
    )
