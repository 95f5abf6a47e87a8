"""The monthly job's stage results, built lazily from the raw extracts.

``Stages`` names each intermediate table of the run once, so every query
that needs, say, the scored rows builds them the same way. Nothing here runs
until an action; Catalyst sees one plan from the Parquet scans to the result
and prunes the columns and pushes the filters of the cleaners into the scans.
With ``by``, the extracts hold the inputs of many runs, told apart by those
columns, and every stage treats each run on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarbook.operators.cleaning import (
    clean_catalog,
    clean_product_links,
    clean_web_products,
)
from cellarbook.operators.revenue import product_revenue
from cellarbook.operators.scoring import classify
from cellarbook.sources.raw import RawExtracts


class Stages:
    def __init__(self, raw: RawExtracts, by: Sequence[str] = ()):
        self.raw = raw
        self.by = list(by)

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> Stages:
        return cls(RawExtracts.read(spark, base_dir))

    @cached_property
    def erp_clean(self) -> DataFrame:
        return clean_catalog(self.raw.erp, self.by)

    @cached_property
    def web_clean(self) -> DataFrame:
        return clean_web_products(self.raw.web, self.by)

    @cached_property
    def liaison_clean(self) -> DataFrame:
        return clean_product_links(self.raw.links, self.by)

    @cached_property
    def merged(self) -> DataFrame:
        return product_revenue(
            self.erp_clean,
            self.liaison_clean,
            self.web_clean,
            self.by,
        )

    @cached_property
    def scored(self) -> DataFrame:
        return classify(self.merged, by=self.by)
