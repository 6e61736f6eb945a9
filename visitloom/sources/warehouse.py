"""Source table resolution, with batch and streaming readers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from os import PathLike
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from visitloom.parallel import run_concurrently
from visitloom.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from visitloom.storage.files import SharedPath
from visitloom.storage.views import quoted

CATALOG_PREFIX = "table:"

Location = str | PathLike | DataFrame
Transform = Callable[[DataFrame], DataFrame]


class Warehouse:
    """The source tables of one health system. ``warehouse[name]`` reads and validates a table.

    Args:
        spark: The session to read with.
        source: A directory containing ``<table>.parquet`` for each table, a mapping from table
            names to locations, or another warehouse.
        **locations: Per-table locations that override ``source``.

    A location is a Parquet file or directory, ``table:<name>`` for a catalog table, or a
    DataFrame, which allows input from any other Spark reader.
    """

    def __init__(
        self, spark: SparkSession, source: Source | None = None, **locations: Location
    ):
        self.spark = spark
        self._folder: str | None = None
        self._locations: dict[str, Location] = {}
        self._adjustments: tuple[tuple[str, Transform], ...] = ()
        self._opened: dict[str, DataFrame] = {}
        if isinstance(source, Warehouse):
            self._folder = source._folder
            self._locations.update(source._locations)
            self._adjustments = source._adjustments
            self._opened = {
                n: df for n, df in source._opened.items() if n not in locations
            }
        elif isinstance(source, Mapping):
            self._locations.update(source)
        elif source is not None:
            self._folder = str(source).rstrip("/")
        self._locations.update(locations)

    def __getitem__(self, table: str) -> DataFrame:
        return self._prepare(self._open(table), table)

    def open_all(self, tables: Iterable[str]) -> None:
        """Prefetch the file listings and schemas of the given tables concurrently."""
        unopened = [
            table for table in dict.fromkeys(tables) if table not in self._opened
        ]
        run_concurrently(
            self.spark, *(partial(self._open, table) for table in unopened)
        )

    def statement(self, table: str) -> str:
        """Eagerly validate a table's schema and return SQL that casts it to the declared types."""
        df, location = self[table], self._location(table)
        if isinstance(location, DataFrame) or table in dict(self._adjustments):
            relation = f"{table}_{uuid4().hex}"
            df.createTempView(relation)
        elif location.startswith(CATALOG_PREFIX):
            relation = location.removeprefix(CATALOG_PREFIX)
        else:
            relation = f"parquet.{quoted(SharedPath(self.spark, location).absolute())}"
        columns = (
            f"cast({name} as {dtype}) as {name}"
            for name, dtype in SCHEMAS[table].items()
        )
        return f"select {', '.join(columns)} from {relation}"

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Read a table as a stream of incoming files, enforcing the declared schema."""
        location = self._location(table)
        if isinstance(location, DataFrame):
            if not location.isStreaming:
                raise ValueError(f"{table} must be a location or a streaming DataFrame")
            return self._prepare(location, table)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # By default Spark skips files modified over a week before the latest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if location.startswith(CATALOG_PREFIX):
            return self._prepare(
                reader.table(location.removeprefix(CATALOG_PREFIX)), table
            )
        try:
            # Validate first: with an explicit schema, missing columns are silently read as null.
            conform_to_schema(self._open(table), table)
        except AnalysisException as error:
            has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if not has_no_files_yet:
                raise
        if SharedPath(self.spark, location).is_file():
            # File streams require a directory or glob, so express a single file as a glob.
            parent, separator, name = location.rpartition("/")
            location = f"{parent}{separator}{{{name}}}"
        schema_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in SCHEMAS[table].items()
        )
        return self._prepare(reader.schema(schema_ddl).parquet(location), table)

    def adjusted(self, **transforms: Transform) -> Warehouse:
        """Return a copy of this warehouse that applies the given per-table transforms on read."""
        warehouse = Warehouse(self.spark, self)
        warehouse._adjustments += tuple(transforms.items())
        return warehouse

    def _location(self, table: str) -> str | DataFrame:
        if table in self._locations:
            location = self._locations[table]
            return location if isinstance(location, DataFrame) else str(location)
        if self._folder is None:
            raise SchemaError(f"{table} is missing: no location is given for it")
        return f"{self._folder}/{table}.parquet"

    def _open(self, table: str) -> DataFrame:
        if table not in self._opened:
            location = self._location(table)
            if isinstance(location, DataFrame):
                self._opened[table] = location
            elif location.startswith(CATALOG_PREFIX):
                self._opened[table] = self.spark.table(
                    location.removeprefix(CATALOG_PREFIX)
                )
            else:
                self._opened[table] = self.spark.read.parquet(location)
        return self._opened[table]

    def _prepare(self, df: DataFrame, table: str) -> DataFrame:
        df = conform_to_schema(df, table)
        for name, transform in self._adjustments:
            if name == table:
                df = transform(df)
        return df


Source = str | PathLike | Mapping[str, Location] | Warehouse


def read_table(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table, enforcing its declared schema."""
    return Warehouse(spark, source)[table]
