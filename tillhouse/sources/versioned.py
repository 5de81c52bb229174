"""Versioned Parquet tables that can be safely read and rewritten in the same job.

Overwriting a Parquet directory while reading it loses data, and an interrupted write leaves a partial
table. Every write therefore goes to a new directory, and a small versioned JSON manifest lists the
current directories. Nothing is modified or deleted in place.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.errors import IncompleteOutputError
from tillhouse.sources.datasets import COMPACT_PARQUET_OPTIONS, without_partition_sort
from tillhouse.sources.files import Location
from tillhouse.sources.tables import create_local_dataframe


class Journal:
    """A JSON document, ``entries``, persisted in a directory as one numbered file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        latest_file = self._folder.last_name("*.json")
        self.version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.entries: dict = (
            json.loads((self._folder / latest_file).read_text()) if latest_file else {}
        )

    def save(self) -> None:
        """Save ``entries`` as the next version. Fails if another job has saved since the journal was opened."""
        (self._folder / f"{self.version + 1:012d}.json").create_with_text(
            json.dumps(self.entries)
        )
        self.version += 1


class VersionedStore:
    """A single-writer store of tables that share a root directory and are committed atomically.

    A table consists of named parts; writing a part adds it or replaces the part with the same name.
    An instance reads the snapshot that was current when it was opened, plus its own writes. Those
    writes become visible to other readers after :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._data = f"{root}/data"
        self._journal = Journal(spark, f"{root}/versions")
        self._tables = self._journal.entries

    def parts(self, table: str) -> dict[str, str]:
        """Return the path of each part of ``table`` by name, or an empty dict if the table does not exist."""
        parts = self._tables[table]["parts"] if table in self._tables else {}
        return {part: f"{self._data}/{folder}" for part, folder in parts.items()}

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read ``table``, optionally restricted to the given ``parts``."""
        if table not in self._tables:
            raise IncompleteOutputError(
                f"No table {table} has been committed in {self._data}."
            )
        schema = StructType.fromJson(self._tables[table]["schema"])
        paths = [
            path
            for part, path in self.parts(table).items()
            if parts is None or part in parts
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self._spark, [], schema)
        )

    def read_or_empty(
        self, table: str, schema: StructType | str, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame with ``schema`` if the table does not exist."""
        return (
            self.read(table, parts)
            if table in self._tables
            else create_local_dataframe(self._spark, [], schema)
        )

    def write(
        self,
        table: str,
        df: DataFrame,
        part: str = "whole",
        partition_by: Sequence[str] = (),
        **options,
    ) -> None:
        """Write one part of ``table``. ``options`` are passed to the Parquet writer."""
        folder = uuid.uuid4().hex
        with without_partition_sort(df.sparkSession) if partition_by else nullcontext():
            df.write.options(**options).parquet(
                f"{self._data}/{folder}", partitionBy=list(partition_by)
            )
        self._register(table, df.schema, {part: folder})

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to ``table`` as a new part and return that part, read back from storage."""
        part = uuid.uuid4().hex
        self.write(table, df, part)
        return self.read(table, [part])

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        replaced_parts: Collection[str] = (),
    ) -> None:
        """Replace ``replaced_parts`` with one part per ``partition_col`` value, named after it, in a single job."""
        folder = uuid.uuid4().hex
        with without_partition_sort(df.sparkSession):
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(
                f"{self._data}/{folder}", partitionBy=partition_col
            )
        partition_dirs = Location(self._spark, f"{self._data}/{folder}").names(
            f"{partition_col}=*"
        )
        for part in self.parts(table).keys() & replaced_parts:
            del self._tables[table]["parts"][part]
        parts = {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}"
            for name in partition_dirs
        }
        self._register(table, df.drop(partition_col).schema, parts)

    def forget(self, table: str) -> None:
        """Drop ``table`` from the next version without deleting its data files."""
        self._tables.pop(table, None)

    def commit(self) -> None:
        """Make all writes since the last commit visible."""
        self._journal.save()

    def unused_folders(self) -> list[str]:
        """List directories orphaned by earlier versions and abandoned writes, for a retention job to expire."""
        in_use = {
            folder.split("/")[0]
            for table in self._tables.values()
            for folder in table["parts"].values()
        }
        return [
            f"{self._data}/{name}"
            for name in Location(self._spark, self._data).names("*")
            if name not in in_use
        ]

    def _register(self, table: str, schema: StructType, parts: dict[str, str]) -> None:
        entry = self._tables.setdefault(table, {"parts": {}})
        entry["schema"] = schema.jsonValue()
        entry["parts"].update(parts)
