"""Raw extract tables as they land, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Names of the landed raw tables in a data folder.
ERP_TABLE = "erp_catalog"
LINKS_TABLE = "product_links"
WEB_TABLE = "web_export"
WORKBOOKS_TABLE = "landing_workbooks"
INBOX_TABLE = "landing_inbox"
# The same three extracts for many earlier runs at once, told apart by RUN.
ARCHIVE_TABLES = ("archive_erp", "archive_links", "archive_web")
RUN = "run_id"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass
class RawExtracts:
    """The three raw extracts of one landing folder."""

    erp: DataFrame
    links: DataFrame
    web: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> RawExtracts:
        return cls(
            read_table(spark, base_dir, ERP_TABLE),
            read_table(spark, base_dir, LINKS_TABLE),
            read_table(spark, base_dir, WEB_TABLE),
        )

    @classmethod
    def read_archive(cls, spark: SparkSession, base_dir: str) -> RawExtracts:
        """The extracts of every archived run, with their ``run_id``."""
        return cls(*[read_table(spark, base_dir, name) for name in ARCHIVE_TABLES])

    def by_name(self) -> dict[str, DataFrame]:
        return {ERP_TABLE: self.erp, LINKS_TABLE: self.links, WEB_TABLE: self.web}
