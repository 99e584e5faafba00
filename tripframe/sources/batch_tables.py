"""Parquet tables appended in atomic batches, so an interrupted job can safely be rerun."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from tripframe.scaling.joins import build_semi_join_filter, merge_join
from tripframe.scaling.picks import top_n_per_key
from tripframe.schemas import LONG, build_schema
from tripframe.sources.folders import Folder
from tripframe.sources.tables import empty_table

# Marker file identifying a keyed table's batch as a full snapshot.
_COMPLETE = "_COMPLETE"


class BatchTable:
    """A table with one `batch=N` partition per write. Concurrent writers are not supported.

    Each batch is written to a hidden staging directory and committed by renaming it. Readers never
    see a partial batch, and files are never overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._folder = Folder(spark, path)

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = [
            name for name in self._folder.names() if not name.startswith(("_", "."))
        ]
        if not all(name.startswith("batch=") for name in names):
            raise ValueError(
                f"{self.path} holds files that were not written as batches"
            )
        return sorted(int(name.removeprefix("batch=")) for name in names)

    def next_batch(self) -> int:
        """Return the highest committed batch ID plus one, or 1 if there are no batches."""
        return max(self.batches(), default=0) + 1

    def has(self, batch: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.has(f"batch={batch}")

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Write the rows as the given batch (by default the next one) and return its ID.

        This is a no-op if the batch already exists.
        """
        if batch is None:
            batch = self.next_batch()
        if not self.has(batch):
            self._folder.make(f"batch={batch}", partial(self._write, rows, batch))
        return batch

    def discard_own(self, batches: Iterable[int]) -> None:
        """Delete the given batches if this instance wrote them. Earlier runs' batches are kept."""
        for batch in batches:
            self._folder.remove_if_made(f"batch={batch}")

    def _write(self, rows: DataFrame, batch: int, dir_name: str) -> None:
        writer = rows.select(*self.schema.names).write.partitionBy(self._partition_by)
        writer.parquet(f"{self.path}/{dir_name}")

    def read_numbered(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the `batch` partition column."""
        schema = build_schema(self.schema, batch=LONG)
        batches = self.batches() if batches is None else batches
        if not batches:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/batch={batch}" for batch in batches])
        return df.select(*schema.names)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than `before`."""
        batch_ids = [
            batch for batch in self.batches() if before is None or batch < before
        ]
        return self.read_numbered(batch_ids).drop("batch")

    def read_batch(self, batch: int) -> DataFrame:
        """Read a single committed batch."""
        return self.read_numbered([batch]).drop("batch")

    def append_and_read(self, rows: DataFrame) -> DataFrame:
        """Write the rows as the next batch and read that batch back."""
        return self.read_batch(self.append(rows))

    def next_ids(self, column: str) -> Column:
        """Return an expression that generates unique IDs greater than any existing ID.

        The IDs are not consecutive, so tasks can assign them without coordination.
        """
        max_ids = (
            self.read_batch(batch).agg(F.max(column)).first()[0]
            for batch in reversed(self.batches())
        )
        last_id = next((max_id for max_id in max_ids if max_id is not None), 0)
        return last_id + 1 + monotonically_increasing_id()


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table that is fully recomputed on each run, and read it back.

    Each version is a separate batch, so the latest batch is the current table.
    """
    return BatchTable(df.sparkSession, path, df.schema).append_and_read(df)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key. Later batches supersede earlier ones.

    Most batches are deltas, so write cost scales with the changes rather than the table size. A
    batch whose ID is a multiple of `compact_every` is written as a full snapshot if the deltas have
    reached `growth` times the previous snapshot's row count. Reads start from the latest snapshot,
    so their cost does not grow with the table's age. All batches are retained as history, and total
    storage is linear in the number of changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 16,
        growth: float = 0.5,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._compact_every = compact_every
        self._growth = growth

    def _has_grown(self, before: int) -> bool:
        if not (active_batches := self._batches_in_force(before)):
            return False
        deltas = self.read_numbered(active_batches[:-1])
        snapshot = self.read_batch(active_batches[-1])
        return deltas.count() >= self._growth * snapshot.count()

    def _write(self, rows: DataFrame, batch: int, dir_name: str) -> None:
        if batch % self._compact_every or not self._has_grown(batch):
            super()._write(rows, batch, dir_name)
            return
        changes = rows.select(*self.schema.names, lit(batch).alias("batch"))
        versions = self.read_numbered(self._batches_in_force(batch)).unionByName(
            changes
        )
        super()._write(self._highest(versions, "batch"), batch, dir_name)
        self._folder.touch(f"{dir_name}/{_COMPLETE}")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally using only batches earlier than `before`."""
        active_batches = self._batches_in_force(before)
        versions = self.read_numbered(active_batches)
        if len(active_batches) > 1:
            versions = self._highest(versions, "batch")
        return versions.select(*self.schema.names)

    def _batches_in_force(self, before: int | None) -> list[int]:
        """Return the batch IDs of the latest snapshot and subsequent deltas, newest first."""
        active_batches = []
        for batch in reversed(self.batches()):
            if before is None or batch < before:
                active_batches.append(batch)
                if self._folder.has(f"batch={batch}/{_COMPLETE}"):
                    break
        return active_batches

    def _highest(self, versions: DataFrame, *order_by: str) -> DataFrame:
        descending = [desc(name) for name in order_by]
        return top_n_per_key(versions, self.keys, descending, 1, "version_rank")

    def merge(
        self, rows: DataFrame, order_by: Sequence[str], filter_column: str
    ) -> int:
        """Upsert the rows, updating a key only if its incoming row is greater by `order_by`.

        `filter_column` is a key column with low cardinality within each merge. Only existing rows
        that match its incoming values are read.
        """
        incoming = self._highest(rows.select(*self.schema.names), *order_by)
        if not self.batches():
            return self.append(incoming)
        existing = self.read().transform(build_semi_join_filter(rows, filter_column))
        existing = existing.select(*self.keys, struct(*order_by).alias("stored"))
        changes = merge_join(incoming, existing, self.keys, "left").where(
            col("stored").isNull() | (struct(*order_by) > col("stored"))
        )
        return self.append(changes)
