"""Named tables kept as immutable Parquet versions under shared storage.

Every write lands in a new version folder first; a table's name is a view of one
version, and one catalogue call points it at the next. Readers therefore see the old
version or the new one, never a mix, and a failed write leaves the previous
table (rows and schema) in place. Replacing a table by a result derived from
that same table works for the same reason: the new rows never overwrite the
files they are read from.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cellarbook.session import new_run_id, shared_dir


# Property of a table's view that names the folder of its version.
VERSION = "cellarbook.version"


class TableExistsError(RuntimeError):
    """Raised when creating a table whose name is already taken."""


class Workspace:
    """A catalog database of named tables plus a folder for the files a job writes."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.folder}/catalog'")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "job") -> Workspace:
        """A new, empty workspace under the session's shared folder."""
        run_id = new_run_id()
        return cls(spark, f"{shared_dir(spark)}/{name}-{run_id}", f"{name}_{run_id}")

    def path(self, *parts: str) -> str:
        return "/".join([self.folder, *parts])

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def location(self, name: str) -> str | None:
        if not self.exists(name):
            return None
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{VERSION}')").first()[1]

    def _write_version(self, name: str, df: DataFrame) -> str:
        location = self.path("tables", name, f"v-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(location)
        return location

    def point(self, name: str, location: str, replace: bool = True) -> None:
        """Let a table's name stand for the version at ``location``, in one catalogue call."""
        verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW"
        self.spark.sql(
            f"{verb} {self.qualified(name)} TBLPROPERTIES ('{VERSION}' = '{location}')"
            f" AS SELECT * FROM parquet.`{location}`"
        )

    def drop(self, name: str) -> None:
        """Forget a table's name; its files stay."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a new table; fail, leaving any existing table untouched, if the name is taken."""
        if self.exists(name):
            raise TableExistsError(f"table {self.database}.{name} already exists")
        location = self._write_version(name, df)
        try:
            self.point(name, location, replace=False)
        except AnalysisException as error:
            if self.exists(name):
                raise TableExistsError(f"table {self.database}.{name} already exists") from error
            raise
        return self.table(name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, schema included; the old version stays readable until the swap."""
        location = self._write_version(name, df)
        self.point(name, location)
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to a table (creating it if needed) as one more committed write into its version."""
        if not self.exists(name):
            return self.save(name, df)
        location = self.location(name)
        df.write.mode("append").parquet(location)
        self.spark.catalog.refreshByPath(location)
        return self.table(name)

    def replace(self, name: str, derive) -> DataFrame:
        """Replace a table by ``derive(current table)``, which may read the table itself."""
        return self.save(name, derive(self.table(name)))
