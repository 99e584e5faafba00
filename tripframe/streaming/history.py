"""Streaming state tables whose lookup cost scales with the requested keys, not the stream's age."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64
from pyspark.sql.types import StructType

from tripframe.scaling.joins import build_semi_join_filter
from tripframe.scaling.limits import LITERAL_LIST_ROWS
from tripframe.sources.batch_tables import BatchTable

_EMPTY_STATS = Row(rows=0, low=None, high=None)


class KeyFilter:
    """The keys in one column of a step's rows. `narrow` filters a DataFrame to those keys."""

    def __init__(self, rows: DataFrame, column: str):
        self.narrow = build_semi_join_filter(rows, column)
        self._keys = rows.select(col(column).alias("key")).dropna()

    def may_lie_between(self, low: int | str, high: int | str) -> bool:
        """Return whether any key may be in the inclusive range. False positives are possible."""
        index = bisect_left(self._spans, low, key=lambda span: span[1])
        return index < len(self._spans) and self._spans[index][0] <= high

    @cached_property
    def _spans(self) -> list[tuple]:
        """One range per key for small key sets, otherwise a single (min, max) range."""
        max_keys = LITERAL_LIST_ROWS.of(self._keys)
        if len(distinct_keys := self._keys.distinct().take(max_keys + 1)) <= max_keys:
            return sorted((key, key) for (key,) in distinct_keys)
        return [self._keys.agg(F.min("key"), F.max("key")).first()]


class _BatchStatsCache:
    """An in-memory cache of per-batch row counts and min/max keys.

    Batches are immutable, so their statistics only need to be computed once per run.
    """

    def __init__(self, table: BatchTable, key: str):
        self._table, self._key = table, key
        self._known: dict[int, Row] = {}

    def unmeasured(self, batches: Sequence[int]) -> list[int]:
        return [batch for batch in batches if batch not in self._known]

    def measure(self, batches: Sequence[int]) -> int:
        """Cache statistics for these batches and return their total row count. Evict all others."""
        if uncached := self.unmeasured(batches):
            aggregates = count("*"), F.min(self._key), F.max(self._key)
            stats_df = (
                self._table.read_numbered(uncached).groupBy("batch").agg(*aggregates)
            )
            for row in stats_df.toDF("batch", "rows", "low", "high").collect():
                self._known[row.batch] = row
        self._known = {batch: self._known.get(batch, _EMPTY_STATS) for batch in batches}
        return sum(stats.rows for stats in self._known.values())

    def read(self, batches: Sequence[int], key_filter: KeyFilter | None) -> DataFrame:
        """Read the batches, skipping those whose cached statistics rule out a matching key."""

        def should_scan(batch: int) -> bool:
            if key_filter is None or (stats := self._known.get(batch)) is None:
                return True
            return stats.low is not None and key_filter.may_lie_between(
                stats.low, stats.high
            )

        return self._table.read_numbered([*filter(should_scan, batches)]).drop("batch")


class HistoryTable(BatchTable):
    """A table optimized for selective lookups by key. Batch IDs must be consecutive from 0.

    The history is also compacted into a snapshot, range-partitioned and sorted by key. A lookup
    reads the snapshot, skipping most of its files. Of the later batches, it reads only the latest
    few and those whose key range overlaps the requested keys. The snapshot is rebuilt every
    `compact_every` batches, but only if the new rows have reached `growth` times its row count.

    Snapshots therefore grow geometrically, and together contain at most 1 + 1 / `growth` times the
    rows in the history. Each run deletes the superseded snapshots that it created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        compact_every: int = 8,
        growth: float = 0.5,
    ):
        super().__init__(spark, path, schema)
        self._key = key
        self._compact_every = compact_every
        self._growth = growth
        # A snapshot's ID is the ID of the last batch it includes.
        self._copies = BatchTable(spark, f"{path}-compacted", self.schema)
        self._copy_extents, self._recent_extents = _BatchStatsCache(
            self._copies, key
        ), _BatchStatsCache(self, key)

    def _write(self, rows: DataFrame, batch: int, dir_name: str) -> None:
        super()._write(rows.sortWithinPartitions(self._key), batch, dir_name)

    def append(self, rows: DataFrame, batch: int) -> int:
        """Write the batch. This invalidates DataFrames returned by earlier reads and lookups."""
        super().append(rows, batch)
        # Exclude this batch from the snapshot, so the snapshot is usable if the batch is replayed.
        if batch and batch % self._compact_every == 0:
            self._compact(batch)
        return batch

    def look_up(self, key_filter: KeyFilter, before: int) -> DataFrame:
        """Return rows matching `key_filter` from batches earlier than `before`.

        All of those batches must exist, as the table directory is not listed. Null keys never match.
        """
        snapshot, recent = self._copy_and_recent(before)
        # This many uncached batches only occur just after startup.
        if len(self._recent_extents.unmeasured(recent)) > self._compact_every:
            self._recent_extents.measure(recent)
        return key_filter.narrow(self._read(snapshot, recent, key_filter))

    def read(self, before: int | None = None) -> DataFrame:
        num_batches = len(self.batches())
        return self._read(
            *self._copy_and_recent(
                num_batches if before is None else min(before, num_batches)
            )
        )

    def _compact(self, before: int) -> None:
        old_snapshots = self._copies.batches()
        if max(old_snapshots, default=-1) >= before - 1:
            return
        snapshot, recent = self._copy_and_recent(before)
        if self._recent_extents.measure(
            recent
        ) >= self._growth * self._copy_extents.measure(snapshot):
            # The row hash acts as a salt, so a hot key can be split across partitions.
            range_columns = self._key, xxhash64(*self.schema.names)
            partitioned = self._read(snapshot, recent).repartitionByRange(
                *range_columns
            )
            self._copies.append(partitioned.sortWithinPartitions(self._key), before - 1)
            self._copies.discard_own(old_snapshots)

    def _copy_and_recent(self, before: int) -> tuple[list[int], range]:
        """Return the IDs of the latest snapshot (if any) and later batches, all below `before`."""
        snapshot = [batch for batch in self._copies.batches() if batch < before][-1:]
        return snapshot, range(max(snapshot, default=-1) + 1, before)

    def _read(
        self, snapshot: list[int], recent: range, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        snapshot_df = self._copy_extents.read(snapshot, key_filter)
        return snapshot_df.union(self._recent_extents.read(recent, key_filter))
