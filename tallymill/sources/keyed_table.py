"""Upserts on plain Parquet folders."""

import uuid
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from tallymill.operators.ranking import first_per_group
from tallymill.sources.filesystem import (
    list_subfolders_with_marker,
    get_total_bytes,
    touch,
)

_MARKER = "_COMMITTED"


class _Version(NamedTuple):
    """The parts of a version folder's name. The random ``attempt`` isolates a retry from earlier partial writes."""

    number: str
    attempt: str
    kind: str
    batch: str


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, stored as versioned Parquet folders of changed rows.

    Upsert cost scales with the batch size rather than the table size. A version is visible only once its commit marker
    exists, so an interrupted write leaves the table unchanged. Every ``compact_after`` upserts, the deltas are
    compacted into one folder or, once they reach the size of the base, into a new base. Files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._compact_after = compact_after

    def batches(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [version.batch for version in self._versions if version.kind == "batch"]

    def has_batch(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch in self.batches()

    def upsert(
        self, rows: DataFrame, batch: str = "unnamed", receipts: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, which must be unique by key.

        ``receipts`` records which inputs the rows came from and is committed atomically with them.
        """
        self._commit(rows, "batch", batch, receipts)
        base, *deltas = self._current_versions()
        if len(deltas) < self._compact_after:
            return
        if sum(map(self._size, deltas)) < self._size(base):
            self._commit(
                self._newest(deltas).sortWithinPartitions(*self._keys), "folded", batch
            )
        else:
            self._commit(self.read().sortWithinPartitions(*self._keys), "base", batch)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions = self._current_versions()
        base = self._scan(versions[:1])
        if len(versions) < 2:
            return base
        deltas = self._scan(versions[1:])
        unchanged = base.join(
            deltas,
            [base[key].eqNullSafe(deltas[key]) for key in self._keys],
            "left_anti",
        )
        return unchanged.unionByName(self._newest(versions[1:]))

    def read_batch(self, batch: str) -> DataFrame:
        """Return the rows upserted by the given batch."""
        upserts = (version for version in self._versions if version.kind == "batch")
        return self._scan([version for version in upserts if version.batch == batch])

    def read_receipts(self, schema: str) -> DataFrame:
        """Return the receipts of all upserts. Every upsert must have been committed with receipts."""
        upserts = (version for version in self._versions if version.kind == "batch")
        return self._spark.read.schema(schema).parquet(
            *map(self._receipts_path, upserts)
        )

    def _commit(
        self, rows: DataFrame, kind: str, batch: str, receipts: DataFrame | None = None
    ) -> None:
        next_number = max(
            (int(version.number) + 1 for version in self._versions), default=0
        )
        version = _Version(f"{next_number:010d}", uuid.uuid4().hex[:8], kind, batch)
        path = self._path(version)
        rows.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        ).write.parquet(path)
        if receipts is not None:
            receipts.write.parquet(self._receipts_path(version))
        touch(self._spark, f"{path}/{_MARKER}")
        self._versions.append(version)

    @cached_property
    def _versions(self) -> list[_Version]:
        """The committed versions. The listing is cached because this instance is the only writer."""
        return [
            _Version(*name.split("-", 3))
            for name in list_subfolders_with_marker(self._spark, self._folder, _MARKER)
        ]

    def _current_versions(self) -> list[_Version]:
        """Return the current base version followed by its deltas."""
        current = []
        for version in self._versions:
            current = {"base": [], "folded": current[:1], "batch": current}[
                version.kind
            ] + [version]
        return current

    def _newest(self, versions: Sequence[_Version]) -> DataFrame:
        if len(versions) == 1:
            return self._scan(versions)
        rows = self._scan(versions).withColumn("_file", col("_metadata.file_path"))
        return first_per_group(rows, self._keys, [desc("_file")]).drop("_file")

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*map(self._path, versions))

    def _size(self, version: _Version) -> int:
        return get_total_bytes(self._spark, self._path(version))

    def _path(self, version: _Version) -> str:
        return f"{self._folder}/{'-'.join(version)}"

    def _receipts_path(self, version: _Version) -> str:
        return f"{self._folder}/receipts/{'-'.join(version)}"
