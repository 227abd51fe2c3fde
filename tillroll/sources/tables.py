"""The table bundle every report reads from.

`ShopTables` opens each raw table lazily with its declared schema and hands
out the shared derived views (current orders, clean lines, deduplicated
events, session channels). Reports built from one bundle share those
DataFrame objects, so one Spark job that combines several reports reuses the
same scans and exchanges instead of recomputing them.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.errors import PySparkException as SparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.parts import PartTable
from tillroll.sources.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read raw table `name` under `root` as Parquet with its declared schema.

    With `strict`, the file's own schema is compared with the declared one
    first (a metadata-only read) and a difference raises `SchemaMismatch`,
    so a drifted file fails the job instead of loading partly.
    """
    path = os.path.join(root, f"{name}.parquet")
    if strict:
        check_schema(spark, path, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Raise `SchemaMismatch` unless the files at `path` have the declared columns of raw table `name`.

    The schemas of all part files are merged first, so one part with another column or type is found too.
    """
    want = [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMAS[name].fields]
    try:
        found = spark.read.option("mergeSchema", "true").parquet(path).schema
    except SparkException as error:
        if "MERGE" not in str(error).upper():
            raise
        raise SchemaMismatch(f"{path}: part files disagree on a column's type") from error
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != got:
        raise SchemaMismatch(f"{path}: expected {want}, found {got}")


def check_parts(table: DataFrame, name: str) -> None:
    """Raise `SchemaMismatch` if any part file of raw table `name` lacks a column or has another type or column.

    A part without a column would load with NULLs, and the merged schema of all parts doesn't show it. This opens each
    file's footer, so it belongs into the job that loads the files, not into every report.
    """
    spark = table.sparkSession
    files = table.inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda file: check_schema(spark, file, name), files))


class ShopTables:
    """Lazy bundle of the raw shop tables under one folder.

    Attributes named after the raw tables return their DataFrames; the
    properties below them return the cleaned views other reports build on.
    Nothing is read or computed until an action runs.
    """

    def __init__(self, spark: SparkSession, root: str, strict: bool = True):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._raw: dict[str, DataFrame] = {}
        self.orders_by_date: PartTable | None = None

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "ShopTables":
        """A bundle over ready DataFrames (for example rows built in memory or read elsewhere)."""
        bundle = cls(spark, root="", strict=False)
        bundle._raw.update(frames)
        return bundle

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_table(self.spark, self.root, name, self.strict)
        return self._raw[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return self.raw(name)
        raise AttributeError(name)

    # Shared derived views. Imports are local to keep module loading acyclic.

    @cached_property
    def current_orders(self) -> DataFrame:
        from tillroll.plans.orders import order_current_state

        return order_current_state(self)

    def latest_orders(self, days: int) -> DataFrame:
        """Current orders, with at least those created in the last `days` days before the newest one.

        Where a job keeps the current orders by date, only these dates are read. Otherwise they are merged from the feed.
        """
        if self.orders_by_date is None:
            return self.current_orders
        return self.orders_by_date.read(self.orders_by_date.newest_dates(days))

    @cached_property
    def clean_lines(self) -> DataFrame:
        from tillroll.plans.lines import order_lines_clean

        return order_lines_clean(self)

    @cached_property
    def events(self) -> DataFrame:
        from tillroll.plans.events import deduplicated_events

        return deduplicated_events(self.session_events)

    @cached_property
    def session_channels(self) -> DataFrame:
        from tillroll.plans.marketing import session_channels

        return session_channels(self)

    @cached_property
    def customers_clean(self) -> DataFrame:
        from tillroll.plans.customers import customers_clean

        return customers_clean(self)

    @cached_property
    def acquisition_channels(self) -> DataFrame:
        from tillroll.plans.marketing import acquisition_channels

        return acquisition_channels(self)


def shop_tables(source: SparkSession | ShopTables, root: str | None = None) -> ShopTables:
    """Accept either a ready bundle or a session plus the folder of raw tables."""
    if isinstance(source, ShopTables):
        return source
    if root is None:
        raise ValueError("a folder of raw tables is required with a SparkSession")
    return ShopTables(source, root)
