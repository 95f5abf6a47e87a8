"""Output folders that readers see change together.

A publication writes every folder anew, as a version beside the earlier ones, and
then one small record that names the version that counts in all of them. A write
that stops at any point leaves the earlier files of every folder as they were and
in use. A publication may also speak for some runs only: then each run's files
are those of the last version that spoke for it, and the other runs' files are
neither rewritten nor moved.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.session import new_run_id
from cellarbook.sources.files import list_folders, read_record, remove_tree, write_record


class Publication:
    """The output folders ``root/<folder>/<version>`` that the record ``root/_<name>.json`` switches."""

    def __init__(self, spark: SparkSession, root: str, name: str, run: str | None = None):
        self.spark, self.root, self.name, self.run = spark, root.rstrip("/"), name, run
        self.record = f"{self.root}/_{name}.json"

    def versions(self) -> list[str]:
        """Versions that hold published files now, in the order in which they were published."""
        return (read_record(self.record) or {"versions": []})["versions"]

    def publish(self, writers: dict[str, Callable[[str], object]], runs: DataFrame | None = None) -> None:
        """Let each folder be written by its function, then switch all folders at once.

        With ``runs``, the new version speaks for these runs: their earlier files no
        longer count, also where nothing new is written for a run.
        """
        version, kept = f"v-{new_run_id()}", []
        if runs is not None:
            runs.select(self.run).write.parquet(self._runs_of(version))
            # Versions whose every run has a newer one are named no more, so the list stays short.
            order = [*self.versions(), version]
            kept = sorted({r.version for r in self._newest(order).select("version").distinct().collect()} - {version}, key=order.index)
        for folder, write in writers.items():
            write(f"{self.root}/{folder}/{version}")
        write_record(self.record, {"versions": [*kept, version]})

    def read(self, folder: str, read: Callable[[str], DataFrame]) -> DataFrame | None:
        """Published rows of a folder, each version read by ``read``; None before the first publication."""
        versions = self.versions()
        if not versions:
            return None
        if self.run is None:
            return read(f"{self.root}/{folder}/{versions[-1]}")
        newest = self._newest(versions)
        parts = [
            read(f"{self.root}/{folder}/{v}").join(newest.where(F.col("version") == v).select(self.run), self.run, "left_semi")
            for v in versions
        ]
        return reduce(DataFrame.unionByName, parts)

    def remove_unpublished(self, folders: list[str]) -> None:
        """Remove what stopped or replaced attempts have left in ``folders``, which must be this run's own."""
        for folder in folders:
            for version in set(list_folders(f"{self.root}/{folder}")) - set(self.versions()):
                remove_tree(f"{self.root}/{folder}/{version}")

    def _runs_of(self, version: str) -> str:
        return f"{self.root}/_{self.name}/{version}"

    def _newest(self, versions: list[str]) -> DataFrame:
        """(run, version): the last of ``versions`` that speaks for each run."""
        runs = [
            self.spark.read.parquet(self._runs_of(v)).select(self.run, F.struct(F.lit(i).alias("place"), F.lit(v).alias("version")).alias("v"))
            for i, v in enumerate(versions)
        ]
        return reduce(DataFrame.union, runs).groupBy(self.run).agg(F.max("v").alias("v")).select(self.run, "v.version")
