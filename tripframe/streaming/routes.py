"""Streaming jobs that load and search routes incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from tripframe.config import DEFAULT_SEARCH, SearchSettings
from tripframe.jobs.loading import RouteTable
from tripframe.operators.itineraries import pair_legs
from tripframe.operators.legs import first_legs, second_legs
from tripframe.schemas import DEFAULT_RECORD_SCHEMAS, RecordSchemas
from tripframe.sources.batch_tables import BatchTable
from tripframe.streaming.history import HistoryTable, KeyFilter
from tripframe.streaming.job import StreamJob

_LEG = """
    route_id bigint, harvest_id bigint, destination string, is_first boolean,
    minFare double, fetchedAt timestamp_ntz
"""
_PAIR = """
    route_id bigint, inbound_route_id bigint, harvest_id bigint, destination string,
    min_total_fare bigint, complete_at timestamp_ntz
"""


class RouteLoader(StreamJob):
    """Load the output of `stream_lines` into a route table, ingesting each file once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        records: RecordSchemas = DEFAULT_RECORD_SCHEMAS,
    ):
        super().__init__(folder)
        self.table = RouteTable(spark, f"{folder}/routes", records)

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table.load(rows, batch)

    def result(self) -> DataFrame:
        return self.table.routes()


class PairEmitter(StreamJob):
    """Emit each leg pair of the main search in the first micro-batch where both legs are available.

    Legs can be matched indefinitely, so they are kept in a table instead of the state store. This
    also lets the join for a skewed airport run across many tasks, unlike a stream-stream join.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        search: SearchSettings = DEFAULT_SEARCH,
        compact_every: int = 8,
    ):
        super().__init__(folder)
        self._search = search
        self._legs = HistoryTable(
            spark, f"{folder}/legs", _LEG, "harvest_id", compact_every
        )
        self._pairs = BatchTable(spark, f"{folder}/pairs", _PAIR)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        columns = self._legs.schema.names
        first_legs_df = first_legs(stream_df, self._search).withColumn(
            "is_first", lit(True)
        )
        second_legs_df = second_legs(stream_df, self._search).withColumn(
            "is_first", lit(False)
        )
        return first_legs_df.select(*columns).union(second_legs_df.select(*columns))

    def store(self, rows: DataFrame, batch: int) -> None:
        self._legs.append(rows, batch)
        new_df = self._legs.read_batch(batch)
        is_first = col("is_first")
        pairs_df = pair_legs(new_df.where(is_first), new_df.where(~is_first))
        if batch > 0:
            history_df = self._legs.look_up(
                KeyFilter(new_df, "harvest_id"), before=batch
            )
            pairs_df = pairs_df.union(
                pair_legs(new_df.where(is_first), history_df.where(~is_first))
            )
            pairs_df = pairs_df.union(
                pair_legs(history_df.where(is_first), new_df.where(~is_first))
            )
        complete_at = greatest("fetchedAt", "inbound_fetchedAt")
        self._pairs.append(pairs_df.withColumn("complete_at", complete_at), batch)

    def result(self) -> DataFrame:
        return self._pairs.read()
