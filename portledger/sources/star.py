"""A common interface for passing the seven star schema tables to jobs as a single argument."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portledger import schema
from portledger.files import literal
from portledger.functions.dates import between_dates


class Star(ABC):
    """Base class for sources that provide warehouse tables by name. Tables are read lazily."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Return the named table as a DataFrame."""

    def has(self, name: str) -> bool:
        """Return whether the named star schema table or derived table exists."""
        return name in schema.STAR_TABLES

    @property
    def fact(self) -> DataFrame:
        return self.read(schema.FACT.name)

    def fact_between(self, start_date: date, end_date: date | None = None) -> DataFrame:
        """Return the declarations whose date key is in the inclusive range. Omit `end_date` for no upper bound."""
        return self.fact.filter(between_dates(start_date, end_date))

    @property
    def dates(self) -> DataFrame:
        return self.read(schema.DATES.name)

    @property
    def importers(self) -> DataFrame:
        return self.read(schema.IMPORTERS.name)

    @property
    def exporters(self) -> DataFrame:
        return self.read(schema.EXPORTERS.name)

    @property
    def commodities(self) -> DataFrame:
        return self.read(schema.COMMODITIES.name)

    @property
    def routes(self) -> DataFrame:
        return self.read(schema.ROUTES.name)

    @property
    def posts(self) -> DataFrame:
        return self.read(schema.POSTS.name)


class Snapshot(Star):
    """A read-only folder with one `<table>.parquet` per table, each read with its declared schema.

    It may also contain the raw inputs: `csv_lines`, `declaration_feed` and `importer_feed`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        table = schema.INPUT_TABLES.get(name) or schema.get_star_table(name)
        return self.spark.read.schema(table.ddl).parquet(literal(self.path(name)))

    @property
    def csv_lines(self) -> DataFrame:
        return self.read(schema.CSV_LINES.name)

    @property
    def declaration_feed(self) -> DataFrame:
        return self.read(schema.DECLARATION_FEED.name)

    @property
    def importer_feed(self) -> DataFrame:
        return self.read(schema.IMPORTER_FEED.name)


class Frames(Star):
    """Caller-supplied DataFrames, which must use the declared types: `Frames(fact_declarations=..., dim_date=...)`."""

    def __init__(self, **tables: DataFrame):
        self._tables = tables

    def read(self, name: str) -> DataFrame:
        return self._tables[name]

    def has(self, name: str) -> bool:
        return name in self._tables
