"""Output tables with atomic, idempotent writes.

Readers never see a partial write. Overwrites and upserts are committed as a new table version (see
`versions`). Appended batches are written to a hidden staging folder and renamed, so any recursive reader can
consume the log; this requires atomic folder renames. Each output supports only one writer at a time.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit, max_by
from pyspark.sql.types import StructType

from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.shaping import union_all
from tallyweir.session import materialize
from tallyweir.sources import storage
from tallyweir.sources.tables import empty_table
from tallyweir.sources.versions import (
    get_current_parts,
    get_current_version_path,
    new_version,
)

# Compact a keyed table's change sets above this count; rewrite the base too if they exceed a fraction of its rows.
MAX_CHANGE_SETS = 16
_COMPACTION_THRESHOLD = 0.25


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `target` if the block succeeds."""
    staging_path = f"{posixpath.dirname(storage.qualify_path(spark, target))}/_staging/{uuid.uuid4().hex}"
    yield staging_path
    storage.rename(spark, staging_path, target)


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select columns in schema order, raising `ValueError` on missing columns, extra columns or type mismatches."""
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"Rows of {df.schema.simpleString()} do not fit the declared schema ({schema})"
        )
    return df.select(*expected_types)


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table at `folder` with `df` and return a DataFrame over the written files."""
    with new_version(df.sparkSession, folder) as version:
        df.write.parquet(version.path)
    return df.sparkSession.read.schema(df.schema).parquet(version.path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version written by `overwrite_table`."""
    return spark.read.parquet(get_current_version_path(spark, folder))


@dataclass(frozen=True)
class BatchLog:
    """An append-only table in which each named batch is stored exactly once."""

    spark: SparkSession
    folder: str
    schema: str
    format: str = "parquet"

    def path(self, batch: int | str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", str(batch)):
            raise ValueError(
                f"Batch name {batch!r} may hold only letters, digits, '_', '.' and '-'"
            )
        return f"{self.folder}/batch-{batch}"

    def has(self, batch: int | str) -> bool:
        return storage.exists(self.spark, self.path(batch))

    def batches(self) -> list[str]:
        names = storage.list_child_names(self.spark, self.folder)
        return [
            name.removeprefix("batch-") for name in names if name.startswith("batch-")
        ]

    def append(self, batch: int | str, df: DataFrame) -> None:
        """Write `df` as `batch`, skipping the write if that batch already exists."""
        df = enforce_schema(df, self.schema)
        if not self.has(batch):
            with staged(self.spark, self.path(batch)) as path:
                df.write.format(self.format).save(path)

    def read(self, batches: Sequence[int | str] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batches is None:
            paths = [self.folder] if storage.exists(self.spark, self.folder) else []
        else:
            paths = [self.path(batch) for batch in batches]
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.format(self.format).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table with one row per non-null key. Upserts write only the changed rows."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return bool(get_current_parts(self.spark, self.folder))

    def replace(self, df: DataFrame) -> None:
        overwrite_table(enforce_schema(df, self.schema), self.folder)

    def upsert(self, updates_df: DataFrame) -> None:
        """Idempotently upsert `updates_df`, which must have one row per key."""
        updates_df = enforce_schema(updates_df, self.schema)
        parts = get_current_parts(self.spark, self.folder)
        if len(parts) > MAX_CHANGE_SETS:
            base_df, *change_sets = map(self._read_layer, parts)
            if union_all(change_sets).count() > _COMPACTION_THRESHOLD * base_df.count():
                parts = []
                updates_df = self._newest_rows([base_df, *change_sets, updates_df])
            else:
                parts = parts[:1]
                updates_df = self._newest_rows([*change_sets, updates_df])
        with new_version(self.spark, self.folder) as version:
            updates_df.write.parquet(version.path)
            version.parts = [*parts, version.name]

    def read(self) -> DataFrame:
        """Read the current snapshot. Small change sets are applied without shuffling the base table."""
        layers = [
            self._read_layer(name)
            for name in get_current_parts(self.spark, self.folder)
        ]
        if not layers:
            return empty_table(self.spark, self.schema)
        return layers[0] if len(layers) == 1 else self._newest_rows(layers)

    def _read_layer(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{name}")

    def _newest_rows(self, layers: Sequence[DataFrame]) -> DataFrame:
        base_df, updates_df, *newer_layers = layers
        if newer_layers:
            union_df = union_all(
                df.withColumn("_layer", lit(i))
                for i, df in enumerate([updates_df, *newer_layers])
            )
            latest_values = [
                max_by(name, "_layer").alias(name)
                for name in base_df.columns
                if name not in self.keys
            ]
            updates_df = union_df.groupBy(*self.keys).agg(*latest_values)
        updated_keys = LookupTable(
            union_all(layers[1:]).select(*self.keys), self.keys, stored=True
        )
        return (
            updated_keys.join(base_df, "left_anti", unique_keys=True)
            .unionByName(updates_df)
            .select(*base_df.columns)
        )


@dataclass(frozen=True)
class DailyTable:
    """A Parquet table with one row per non-null key, partitioned by the day of the key column `time`.

    Upserts rewrite only the affected partitions, so their cost does not grow with the table's history.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    time: str

    def upsert(self, updates_df: DataFrame) -> set[str]:
        """Idempotently upsert `updates_df`, which must have one row per key, and return the affected days."""
        updates_df = materialize(enforce_schema(updates_df, self.schema))
        day_col = date_format(self.time, "yyyy-MM-dd").alias("day")
        affected_days = {
            row.day for row in updates_df.select(day_col).distinct().collect()
        }
        if affected_days:
            df, parts = updates_df, self._parts()
            if not affected_days.isdisjoint(parts):
                # Time-series keys compress so well that Spark's file-size estimate would broadcast millions of rows.
                updated_keys = LookupTable(
                    updates_df.select(*self.keys), self.keys, stored=True
                )
                df = updated_keys.join(
                    self.read(affected_days), "left_anti", unique_keys=True
                ).unionByName(updates_df)
            with new_version(self.spark, self.folder) as version:
                df.select("*", day_col).write.partitionBy("day").parquet(version.path)
                version.parts = sorted(
                    (
                        parts
                        | {day: f"{version.name}/day={day}" for day in affected_days}
                    ).values()
                )
        return affected_days

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for the given days, or all days by default."""
        paths = [
            f"{self.folder}/{part}"
            for day, part in self._parts().items()
            if days is None or day in days
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_table(self.spark, self.schema)
        )

    def _parts(self) -> dict[str, str]:
        return {
            part.rpartition("=")[2]: part
            for part in get_current_parts(self.spark, self.folder)
        }
