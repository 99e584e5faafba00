"""Streaming ingestion of schedule responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.types import ArrayType, StructType

from tripframe.config import DEFAULT_HARVEST, INBOUND, OUTBOUND, HarvestSettings
from tripframe.operators.dimensions import get_first_records_per_trip
from tripframe.operators.harvest import (
    decode_calls,
    enrich_and_validate_flights,
    has_records_or_failure,
    split_valid_and_rejected,
)
from tripframe.operators.quotes import trip_fares
from tripframe.operators.requests import is_in_scope, listed_flights
from tripframe.scaling.joins import drop_existing_keys, merge_join
from tripframe.scaling.overlap import run_together
from tripframe.scaling.workspace import materialize
from tripframe.schemas import (
    BOOLEAN,
    DATE,
    FLIGHT,
    INT,
    LONG,
    STRING,
    only,
    build_schema,
)
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.responses import DEPARTURES, ROUTE_SCHEDULE, decode_schedules
from tripframe.streaming.history import HistoryTable, KeyFilter
from tripframe.streaming.job import OrderedJob, StatefulJob

_RESPONSE_KEYS = ["source", "response_id"]
_CALL_SCHEMA = build_schema(
    source=STRING,
    response_id=LONG,
    trip_id=LONG,
    origin=STRING,
    dest=STRING,
    flight_date=DATE,
    hour_of_day=INT,
    failure=STRING,
    error_text=STRING,
)
_RECORD_PROVENANCE_SCHEMA = build_schema(
    trip_id=LONG, call=build_schema(is_inbound=BOOLEAN, response_id=LONG)
)
_ROUTE_PROVENANCE_SCHEMA = build_schema(trip_id=LONG, response_id=LONG, pos=INT)
_PROBLEMS_TYPE = ArrayType(build_schema(problem=STRING, bad_value=STRING))


class RouteIngest(OrderedJob):
    """Enrich and append flights from a stream built by `union_schedule_responses`.

    Across micro-batches, each trip's responses must arrive in order: departure responses first,
    then by response_id within each kind. All responses are processed, whether requested or not.
    Each trip's airports and airlines are stored in `HistoryTable`s. `quotes` is a static DataFrame.
    """

    order = _RESPONSE_KEYS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        quotes: DataFrame,
        settings: HarvestSettings = DEFAULT_HARVEST,
        compact_every: int = 8,
    ):
        def make_table(name: str, *schemas: StructType) -> BatchTable:
            return BatchTable(spark, f"{folder}/{name}", build_schema(*schemas))

        def make_history_table(name: str, *schemas: StructType) -> HistoryTable:
            return HistoryTable(
                spark,
                f"{folder}/{name}",
                build_schema(*schemas),
                "trip_id",
                compact_every,
            )

        super().__init__(folder)
        self._quotes, self._settings = quotes, settings
        record_schemas = settings.records
        flight_schema = only(
            record_schemas.route, "direction", *record_schemas.flight.names
        )
        self._calls = make_history_table("calls", _CALL_SCHEMA)
        self._airports = make_history_table(
            "airports", _RECORD_PROVENANCE_SCHEMA, record_schemas.airport
        )
        self._airlines = make_history_table(
            "airlines", _RECORD_PROVENANCE_SCHEMA, record_schemas.airline
        )
        self._quarantine = make_table(
            "quarantine",
            _ROUTE_PROVENANCE_SCHEMA,
            flight_schema,
            build_schema(problems=_PROBLEMS_TYPE),
        )
        self._routes = make_table(
            "routes", _ROUTE_PROVENANCE_SCHEMA, record_schemas.route
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_inbound = col("source") == ROUTE_SCHEDULE.table
        calls = decode_calls(stream, self._settings.records).where(
            has_records_or_failure()
        )
        return calls.withColumns(
            {
                "direction": when(is_inbound, INBOUND).otherwise(OUTBOUND),
                "call": struct(is_inbound.alias("is_inbound"), "response_id"),
            }
        )

    def has_step(self, step: int) -> bool:
        return all(
            table.has(step) for table in (self._routes, self._quarantine, self._calls)
        )

    def store_step(self, step_df: DataFrame, step: int) -> None:
        calls = materialize(step_df.dropDuplicates(_RESPONSE_KEYS))
        trip_filter = KeyFilter(calls, "trip_id")
        if step > 0:
            calls = drop_existing_keys(
                calls, self._calls.look_up(trip_filter, before=step), _RESPONSE_KEYS
            )

        update_reference = partial(
            _update_reference_table, trips=trip_filter, step=step
        )
        lookups = run_together(
            step_df.sparkSession,
            partial(
                materialize,
                trip_fares(trip_filter.narrow(self._quotes), self._settings.market),
            ),
            partial(
                update_reference,
                self._airports,
                get_first_records_per_trip(calls, "airports"),
            ),
            partial(
                update_reference,
                self._airlines,
                get_first_records_per_trip(calls, "airlines"),
            ),
        )
        validated = materialize(enrich_and_validate_flights(calls, *lookups))
        routes, rejected = split_valid_and_rejected(validated, self._settings.records)
        run_together(
            step_df.sparkSession,
            partial(self._routes.append, routes, step),
            partial(self._quarantine.append, rejected, step),
            partial(self._calls.append, calls, step),
        )

    def result(self) -> DataFrame:
        return self._routes.read()

    def failed_responses(self) -> DataFrame:
        """Return responses with no flights array, including their request columns and `failure`."""
        # Read the immutable batches, since a running stream may replace the snapshot mid-read.
        return (
            self._calls.read_numbered().where(col("failure").isNotNull()).drop("batch")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected flights with their `problems`."""
        return self._quarantine.read()


def _update_reference_table(
    table: HistoryTable, seen: DataFrame, trips: KeyFilter, step: int
) -> DataFrame:
    """Append records with a new (trip_id, fs) key and return all records for the given trips."""
    existing = table.look_up(trips, before=step)
    table.append(merge_join(seen, existing, ["trip_id", "fs"], "left_anti"), step)
    return table.look_up(trips, before=step + 1)


class DestinationAnnouncer(StatefulJob):
    """Emit each destination once per trip, from departure responses arriving in any order.

    Responses can be arbitrarily late, so the state keeps one small entry per trip and destination:
    the timestamps of the first and latest micro-batches containing it. It is new if they are equal.
    Unlike `dropDuplicates`, this pre-aggregates a hot destination's flights before the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: HarvestSettings = DEFAULT_HARVEST,
    ):
        schema = "trip_id bigint, destination string"
        super().__init__(folder, BatchTable(spark, f"{folder}/destinations", schema))
        self._settings = settings

    def prepare(self, stream: DataFrame) -> DataFrame:
        in_scope = stream.where(is_in_scope(DEPARTURES, self._settings))
        flights = listed_flights(
            decode_schedules(in_scope, only(FLIGHT, "arrivalAirportFsCode"))
        )
        return (
            flights.where(col("arrivalAirportFsCode").isNotNull())
            .withColumn("batch_time", current_timestamp())
            .groupBy("trip_id", col("arrivalAirportFsCode").alias("destination"))
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .where("is_new")
        )
