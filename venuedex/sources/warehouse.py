"""Read input tables from the warehouse folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venuedex.city import City
from venuedex.operators.patterns import PatternLists
from venuedex.schemas import TABLE_SCHEMAS, create_empty_df
from venuedex.sources.files import FileStatus, HadoopPath


class Warehouse:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str, **given: DataFrame) -> None:
        self.spark = spark
        self.path = path
        self._given = {
            table: df.to(create_empty_df(spark, TABLE_SCHEMAS[table]).schema)
            for table, df in given.items()
        }
        self._tables = dict(self._given)

    def __getitem__(self, table: str) -> DataFrame:
        """Return a table with its declared schema. Files are listed once, so a job sees a consistent snapshot."""
        if table not in self._tables:
            self._tables[table] = self._open(table)
        return self._tables[table]

    def with_tables(self, **given: DataFrame) -> Warehouse:
        """Return a warehouse at the same path with some tables overridden, such as custom domain lists."""
        return Warehouse(self.spark, self.path, **(self._given | given))

    def optional(self, table: str) -> DataFrame:
        """Return a table, or an empty DataFrame if it does not exist yet."""
        exists = (
            table in self._tables
            or HadoopPath(self.spark, self._path_of(table)).exists()
        )
        return (
            self[table] if exists else create_empty_df(self.spark, TABLE_SCHEMAS[table])
        )

    def with_manifest(self, table: str) -> tuple[DataFrame, list[FileStatus] | None]:
        """Return an optional table's current contents and file manifest. Overridden tables have no manifest.

        Files are listed before the table is read, so a concurrent change shows up in the next manifest and is not missed.
        """
        if table in self._given:
            return self._given[table], None
        files = HadoopPath(self.spark, self._path_of(table)).files()
        return (
            self._open(table)
            if files
            else create_empty_df(self.spark, TABLE_SCHEMAS[table])
        ), files

    @cached_property
    def city(self) -> City:
        return City.from_session(self.spark)

    @cached_property
    def domains(self) -> PatternLists:
        """Pattern lists built from the domain rules."""
        return PatternLists.of(self["domain_rules"])

    @cached_property
    def domains_and_areas(self) -> PatternLists:
        """Pattern lists built from the domain rules and the area gazetteer."""
        return PatternLists.of(self["domain_rules"], self["areas"])

    def _open(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            self._path_of(table)
        )

    def _path_of(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"
