"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from itertools import pairwise
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from tripframe.scaling.limits import STEP_ROWS
from tripframe.scaling.workspace import LoopCheckpointer
from tripframe.sources.batch_tables import BatchTable

# Micro-batch size for jobs that accept input in any order. It limits how much is reprocessed
# after a restart. An `OrderedJob` limits this by row count instead.
BATCH_BYTES = 256 * 2**30

_PLAN_SCHEMA = "first_step int, cuts array<array<string>>"


class StreamJob(ABC):
    """A resumable streaming job that stores its checkpoint and tables in one directory.

    Spark replays interrupted micro-batches. Table writes are idempotent per batch ID, so a replay
    writes any missing output without creating duplicates.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run as part of the streaming query plan."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of prepared rows and write its output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or `availableNow` if None."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.store)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


class OrderedJob(StreamJob):
    """A job that must process rows in `order`, even though its input files are unordered.

    Limiting the files per trigger would break that order, so each micro-batch reads the whole
    backlog and splits the prepared rows into consecutive steps of about `STEP_ROWS` rows. Each step
    is committed before the next begins. Step boundaries are also persisted, so a restart resumes
    at the interrupted step.
    """

    order: Sequence[str]

    def __init__(self, folder: str):
        super().__init__(folder)
        self._backlog = LoopCheckpointer()

    @abstractmethod
    def store_step(self, step_df: DataFrame, step: int) -> None:
        """Process one step and write its output. Steps are numbered from 0 across all batches."""

    @abstractmethod
    def has_step(self, step: int) -> bool:
        """Return whether all of the step's output has been committed."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        backlog = self._backlog.advance(batch_df)
        first_step, boundaries = self._plan(backlog, batch_id)
        boundary_predicates = [
            lit(True),
            *map(self._is_at_or_after, boundaries),
            lit(False),
        ]
        for step, (reached_start, reached_end) in enumerate(
            pairwise(boundary_predicates), first_step
        ):
            if not self.has_step(step):
                self.store_step(backlog.where(reached_start & ~reached_end), step)

    def _plan(self, backlog: DataFrame, batch_id: int) -> Row:
        """Load or create the batch's plan: `first_step` and `cuts` (step boundaries as strings)."""
        spark = backlog.sparkSession
        plans = BatchTable(spark, f"{self.folder}/steps", _PLAN_SCHEMA)
        if plans.has(batch_id):
            return plans.read_batch(batch_id).first()
        first_step, boundaries = 0, []
        if batch_id:
            previous_plan = plans.read_batch(batch_id - 1).first()
            first_step = previous_plan.first_step + len(previous_plan.cuts) + 1
        if (num_steps := ceil(backlog.count() / STEP_ROWS.of(backlog))) > 1:
            partitioned = backlog.select(*self.order).repartitionByRange(
                num_steps, *self.order
            )
            min_keys = partitioned.groupBy(spark_partition_id()).agg(
                F.min(struct("*")).alias("first")
            )
            string_columns = [col("first")[name].cast("string") for name in self.order]
            boundaries = [
                list(row)
                for row in min_keys.orderBy("first")
                .select(*string_columns)
                .collect()[1:]
            ]
        plan = {
            "first_step": lit(first_step),
            "cuts": lit(boundaries).cast("array<array<string>>"),
        }
        plans.append(spark.range(1, numPartitions=1).withColumns(plan), batch_id)
        return Row(first_step=first_step, cuts=boundaries)

    def _is_at_or_after(self, boundary: Sequence[str]) -> Column:
        """Build the predicate `order >= boundary` column by column, so the scan can skip files."""
        condition = lit(True)
        for name, value in reversed(list(zip(self.order, boundary))):
            condition = (col(name) > value) | ((col(name) == value) & condition)
        return condition


class StatefulJob(StreamJob):
    """A job that runs a streaming aggregation in update mode and writes the changed rows."""

    output_mode = "update"

    def __init__(self, folder: str, table: BatchTable):
        super().__init__(folder)
        self.table = table

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            # The output already exists, but the batch must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
