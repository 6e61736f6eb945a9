"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, each write
goes to new directories and is then committed by a numbered manifest of the table's directories::

    <table>/write-<id>/part-*.parquet, or <table>/<column>=<value>/write_id=<id>/part-*.parquet
    <table>/_versions/0000000007.json

Readers therefore see either the old or the new version, and an interrupted job leaves the old one
intact. Job progress metadata is stored in the same manifest, so it is always consistent with the
data. Files are never deleted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from posixpath import dirname
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from visitloom.storage.files import SharedPath, escape_glob
from visitloom.storage.views import publish_view, quoted

_WRITE_ID = "write_id"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version. Version 0 means the table has never been written."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """A versioned Parquet table at a path, optionally partitioned by the ``partition_by`` column.

    Write methods accept commit metadata (``notes``) as keyword arguments. Values must be
    JSON-serializable and carry over until a later write sets the same key.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self._spark = spark
        self._root = SharedPath(spark, str(path))
        self._partition_by = partition_by

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the current one."""
        number = number or self._newest_number()
        return (
            TableVersion(**json.loads(self._file_of(number).read_text()))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version().number > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the given or current version, isolated from later writes."""
        version = version or self.version()
        if version.number == 0:
            raise FileNotFoundError(f"no table has been written at {self._root}")
        schema = StructType.fromJson(version.schema)
        reader = self._spark.read.schema(schema).option("basePath", str(self._root))
        folders = [escape_glob(f"{self._root}/{folder}") for folder in version.folders]
        return reader.parquet(*folders).to(schema.toNullable())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the current rows for the given date or numeric partition values."""
        version = self.version()
        prefixes = self._prefixes(values)
        folders = [folder for folder in version.folders if folder.startswith(prefixes)]
        return self.read(TableVersion(version.number, folders, version.schema))

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows, notes, keeps=lambda folder: False)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without modifying existing files."""
        self._commit(rows, notes, keeps=lambda folder: True)

    def replace_appended(self, rows: DataFrame, **notes: Any) -> None:
        """Replace all data appended since the last full write with ``rows``."""
        base_folders = self.version().folders[:1]
        self._commit(rows, notes, keeps=lambda folder: folder in base_folders)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object], **notes: Any
    ) -> None:
        """Overwrite the partitions for the given date or numeric values with ``rows``."""
        prefixes = self._prefixes(values)
        self._commit(rows, notes, keeps=lambda folder: not folder.startswith(prefixes))

    def compact(self, max_folders: int = 16) -> None:
        """Compact each partition spanning more than ``max_folders`` directories into one."""
        version = self.version()
        counts = Counter(map(dirname, version.folders))
        fragmented = [
            folder
            for folder in version.folders
            if counts[dirname(folder)] > max_folders
        ]
        if fragmented:
            rows = self.read(TableVersion(version.number, fragmented, version.schema))
            self._commit(rows, {}, keeps=lambda folder: folder not in fragmented)

    def statement(self) -> str:
        """Return SQL that reads the current version. The table must be unpartitioned."""
        if self._partition_by is not None:
            raise ValueError("a partitioned table cannot be read by its path alone")
        path_glob = f"{escape_glob(self._root.absolute())}/{{{','.join(self.version().folders)}}}"
        return f"select * from parquet.{quoted(path_glob)}"

    def register(self, name: str) -> None:
        """Register the current version as a persistent catalog view for SQL users."""
        publish_view(self._spark, name, self.statement())

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and uncommitted writes, for retention cleanup."""
        active_folders = set(self.version().folders)
        return [
            f"{self._root}/{name}"
            for name in self._folders("*")
            if name not in active_folders
        ]

    def _file_of(self, number: int) -> SharedPath:
        return self._root / f"_versions/{number:010}.json"

    def _newest_number(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so no directory listing is needed.
        """
        upper_bound = 1
        while self._file_of(upper_bound).is_file():
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        existing_count = bisect_left(
            candidates, True, key=lambda n: not self._file_of(n).is_file()
        )
        return upper_bound // 2 + existing_count

    def _prefixes(self, values: Iterable[object]) -> tuple[str, ...]:
        return tuple(f"{self._partition_by}={value}/" for value in values)

    def _commit(
        self, rows: DataFrame, notes: dict[str, Any], keeps: Callable[[str], bool]
    ) -> None:
        current = self.version()
        retained = [folder for folder in current.folders if keeps(folder)]
        if (
            retained
            and StructType.fromJson(current.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table at {self._root}"
            )
        new_version = TableVersion(
            number=current.number + 1,
            folders=retained + self._write(rows),
            schema=rows.schema.jsonValue(),
            notes=current.notes | notes,
        )
        self._file_of(new_version.number).create_text(json.dumps(asdict(new_version)))

    def _write(self, rows: DataFrame) -> list[str]:
        # The "w" prefix stops Spark's partition type inference from parsing the ID as a number.
        write_id = f"w{uuid4().hex}"
        if self._partition_by is None:
            rows.write.parquet(f"{self._root}/write-{write_id}")
        else:
            writer = rows.withColumn(_WRITE_ID, F.lit(write_id)).write.mode("append")
            writer.partitionBy(self._partition_by, _WRITE_ID).parquet(str(self._root))
        return self._folders(write_id)

    def _folders(self, write_id: str) -> list[str]:
        if self._partition_by is None:
            return self._root.matches(f"write-{write_id}")
        return self._root.matches(f"{self._partition_by}=*/{_WRITE_ID}={write_id}")
