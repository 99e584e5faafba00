"""Streaming jobs that monitor fares and quote service failures from quote responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    when,
    window,
)

from tripframe.config import DEFAULT_MARKET, Market
from tripframe.operators.quotes import (
    ARRIVAL_ORDER,
    ROUTE_DAY,
    observation_struct,
    filter_priced_responses,
)
from tripframe.scaling.joins import Lookup, build_semi_join_filter, join_lookups
from tripframe.scaling.picks import last_per_key
from tripframe.scaling.sequences import (
    aggregate_preceding,
    highest,
    prepare_ordered_rows,
)
from tripframe.scaling.workspace import materialize
from tripframe.sources.batch_tables import BatchTable, KeyedTable
from tripframe.sources.responses import decode_quotes
from tripframe.streaming.job import OrderedJob, StatefulJob

_OBSERVATION_SCHEMA = """
    origin string, dest string, flight_date date,
    fare double, received_at timestamp_ntz, response_id bigint
"""
_ALERT_SCHEMA = """
    response_id bigint, origin string, dest string, flight_date date,
    received_at timestamp_ntz, previous_fare double, fare double
"""
_BLOCK_SCHEMA = (
    "window_start timestamp_ntz, block bigint, calls int, failed int, unpriced int"
)
_BLOCK_KEYS = ("window_start", "block")
_WINDOW_SCHEMA = """
    window_start timestamp_ntz, calls bigint, failed bigint, unpriced bigint, failure_rate double
"""


class LatestFares(StatefulJob):
    """Track the latest and lowest fare per route and flight date, regardless of response order.

    Both are min/max aggregates, so late and duplicate responses need no special handling.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, market: Market = DEFAULT_MARKET
    ):
        schema = f"{_OBSERVATION_SCHEMA}, lowest_fare double"
        super().__init__(
            base_dir, KeyedTable(spark, f"{base_dir}/fares", schema, ROUTE_DAY)
        )
        self._market = market

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_priced_responses(stream_df, self._market)
            .groupBy(*ROUTE_DAY)
            .agg(
                F.max(observation_struct()).alias("latest"),
                F.min("fare").alias("lowest_fare"),
            )
            .select(*ROUTE_DAY, "latest.*", "lowest_fare")
        )


class FareDropAlerts(OrderedJob):
    """Emit an alert when a fare is at least 20% below the previous one for its route and date.

    Batches must be in arrival order; rows within a batch may be unordered. The latest observation
    per route and flight date is stored in a table, and rows that are not newer are dropped as
    duplicates.
    """

    order = ARRIVAL_ORDER

    def __init__(
        self, spark: SparkSession, base_dir: str, market: Market = DEFAULT_MARKET
    ):
        super().__init__(base_dir)
        self._market = market
        self._last_seen = KeyedTable(
            spark, f"{base_dir}/last_seen", _OBSERVATION_SCHEMA, ROUTE_DAY
        )
        self._alerts = BatchTable(spark, f"{base_dir}/alerts", _ALERT_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_priced_responses(stream_df, self._market).select(
            *self._last_seen.schema.names
        )

    def has_step(self, step: int) -> bool:
        return self._last_seen.has(step)

    def store_step(self, df: DataFrame, step: int) -> None:
        observations_df = materialize(
            prepare_ordered_rows(df, ROUTE_DAY, ARRIVAL_ORDER, sized_by=df)
        )
        stored_df = self._last_seen.read(before=step).transform(
            build_semi_join_filter(observations_df, "flight_date")
        )
        last_seen_lookup = Lookup(
            stored_df.select(*ROUTE_DAY, observation_struct().alias("stored")),
            ROUTE_DAY,
        )
        new_df = join_lookups(observations_df, last_seen_lookup).where(
            col("stored").isNull() | (observation_struct() > col("stored"))
        )

        previous_fare = coalesce("earlier.fare", "stored.fare")
        with_previous_df = aggregate_preceding(
            new_df, ROUTE_DAY, ARRIVAL_ORDER, earlier=highest(observation_struct())
        )
        fare_drops_df = with_previous_df.where(
            (previous_fare > 0) & (5 * col("fare") <= 4 * previous_fare)
        )
        self._alerts.append(
            fare_drops_df.withColumn("previous_fare", previous_fare), step
        )
        self._last_seen.append(last_per_key(new_df, ROUTE_DAY, ARRIVAL_ORDER), step)

    def result(self) -> DataFrame:
        return self._alerts.read()


class FailureRates(StatefulJob):
    """Count quote service calls and failures in sliding windows over arrival time.

    Each response is counted once, even if late or redelivered, so every response ID must be kept in
    state. IDs are stored in bitmaps, one per block of 64 consecutive IDs. Setting a bit is
    idempotent, and the bitmaps are merged before the shuffle, which `dropDuplicates` would not do.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        length: str = "15 minutes",
        step: str = "5 minutes",
    ):
        super().__init__(
            base_dir,
            KeyedTable(spark, f"{base_dir}/blocks", _BLOCK_SCHEMA, _BLOCK_KEYS),
        )
        self._windows = KeyedTable(
            spark, f"{base_dir}/windows", _WINDOW_SCHEMA, ["window_start"]
        )
        self._length, self._step = length, step

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        block_id = shiftright("response_id", 6).alias("block")
        bit_mask = expr("shiftleft(1L, int(response_id & 63))")
        has_failed = col("quote_count").isNull()

        def count_distinct_responses(condition: Column) -> Column:
            return bit_count(bit_or(when(condition, bit_mask).otherwise(0)))

        counts_df = (
            decode_quotes(stream_df)
            .groupBy(window("received_at", self._length, self._step), block_id)
            .agg(
                count_distinct_responses(lit(True)).alias("calls"),
                count_distinct_responses(has_failed).alias("failed"),
                count_distinct_responses(~has_failed & col("minFare").isNull()).alias(
                    "unpriced"
                ),
            )
        )
        return counts_df.withColumn("window_start", col("window.start"))

    def store(self, df: DataFrame, batch: int) -> None:
        super().store(df, batch)
        filter_updated_windows = build_semi_join_filter(
            self.table.read_batch(batch), "window_start"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("calls", "failed", "unpriced")
        ]
        window_totals_df = (
            filter_updated_windows(self.table.read())
            .groupBy("window_start")
            .agg(*sum_exprs)
        )
        failure_rate = col("failed") / col("calls")
        self._windows.append(
            window_totals_df.withColumn("failure_rate", failure_rate), batch
        )

    def result(self) -> DataFrame:
        return self._windows.read()
