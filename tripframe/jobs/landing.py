"""Call the services and persist their responses, so that downstream jobs need not call them again."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tripframe.config import HarvestSettings, Service
from tripframe.operators.destinations import distinct_destinations
from tripframe.operators.enrich import union_directions
from tripframe.operators.flights import parse_times
from tripframe.operators.harvest import (
    join_decoded_responses,
    filter_before_stops,
    keys_only_settings,
    extract_valid_flights,
    find_stopping_calls,
)
from tripframe.operators.requests import (
    build_inbound_requests,
    listed_flights,
    build_outbound_requests,
    get_request_status,
    build_route_fare_requests,
    get_service,
    filter_pending_requests,
)
from tripframe.operators.trips import create_single_trip
from tripframe.scaling.joins import RowFilter, build_semi_join_filter, merge_join
from tripframe.scaling.workspace import materialize, snapshot
from tripframe.schemas import TABLE_SCHEMAS
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.fetch import (
    Transport,
    distribute_requests,
    fetch_distributed,
    http_get,
    task_count,
)
from tripframe.sources.responses import (
    DEPARTURES,
    QUOTE,
    REQUEST_KINDS,
    ROUTE_SCHEDULE,
    Landed,
    RequestKind,
)
from tripframe.sources.tables import table_path

# Size of the id range that `monotonically_increasing_id` reserves for each task.
_IDS_PER_TASK = 2**33


class LandingZone:
    """Reads and appends to the trips table and the three response tables of a data directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: HarvestSettings,
        transport: Transport = http_get,
    ):
        self.settings = settings
        self._transport = transport
        self.trips = BatchTable(
            spark, table_path(data_dir, "trips"), TABLE_SCHEMAS["trips"]
        )
        self._tables = {
            kind: BatchTable(
                spark, table_path(data_dir, kind.table), TABLE_SCHEMAS[kind.table]
            )
            for kind in REQUEST_KINDS
        }

    def read(self) -> Landed:
        """Return all responses stored so far."""
        return Landed(*(table.read() for table in self._tables.values()))

    def add_trip(self, outbound: str, inbound: str) -> DataFrame:
        """Store a new trip under the next available id, and return it as a single-row DataFrame."""
        trip = create_single_trip(self.trips.spark, outbound, inbound)
        new_id = self.trips.next_ids("trip_id")
        return self.trips.append_and_read(trip.withColumn("trip_id", new_id))

    def land(self, kind: RequestKind, requests: DataFrame) -> DataFrame:
        """Send each request once, store the responses, and return the full response table."""
        table = self._tables[kind]
        service = get_service(kind, self.settings)
        batches = _split_into_batches(requests.select(*kind.keys, "url"), service)
        first_batch = table.next_batch()
        base_ids = table.next_ids("response_id")
        ids_per_batch = task_count(requests, service) * _IDS_PER_TASK
        for index, batch in enumerate(batches):
            responses = fetch_distributed(batch, service, self._transport)
            with_ids = responses.withColumn(
                "response_id", base_ids + index * ids_per_batch
            )
            table.append(with_ids, first_batch + index)
        return table.read()

    def land_open(
        self,
        kind: RequestKind,
        requests: DataFrame,
        own: RowFilter,
        retry_failed: bool = False,
    ) -> DataFrame:
        """Send the requests with no stored response, and return the responses filtered by `own`."""
        landed = own(self._tables[kind].read())
        if retry_failed:
            pending = filter_pending_requests(
                get_request_status(requests, landed, kind)
            )
        else:
            landed_keys = landed.select(*kind.keys).distinct()
            pending = merge_join(requests, landed_keys, kind.keys, "left_anti")
        return own(self.land(kind, pending))

    def land_trips(
        self,
        trips: DataFrame,
        *,
        stop_at_bad_flight: bool = True,
        retry_failed: bool = False
    ) -> Landed:
        """Fetch departures, then return flights from the destinations found, then fares.

        Paid calls whose results the harvest would discard are skipped: no return flights are
        requested for a trip that aborts on its departures, and only retained routes are priced.
        A rerun resumes without repeating stored calls, except failed ones if `retry_failed` is set.
        The result holds these trips' responses, and reading it skips the files of other trips.
        """
        return self._land(
            trips, keys_only_settings(self.settings), stop_at_bad_flight, retry_failed
        )[0]

    def land_and_decode(
        self,
        trips: DataFrame,
        *,
        stop_at_bad_flight: bool = True,
        retry_failed: bool = False
    ) -> tuple[Landed, DataFrame]:
        """Like `land_trips`, but also return the decoded `schedule_calls` for a harvest to reuse."""
        return self._land(trips, self.settings, stop_at_bad_flight, retry_failed)

    def _land(
        self,
        trips: DataFrame,
        settings: HarvestSettings,
        stop_at_bad_flight: bool,
        retry_failed: bool,
    ) -> tuple[Landed, DataFrame]:
        trip_filter = build_semi_join_filter(trips, "trip_id")
        land_pending = partial(
            self.land_open, own=trip_filter, retry_failed=retry_failed
        )

        requests = build_outbound_requests(trips, settings)
        departures = join_decoded_responses(
            requests, land_pending(DEPARTURES, requests), DEPARTURES, settings
        )
        destinations = materialize(distinct_destinations(listed_flights(departures)))

        active_trips = trips
        if stop_at_bad_flight:
            stopping_calls = find_stopping_calls(departures)
            active_trips = materialize(
                merge_join(trips, stopping_calls, ["trip_id"], "left_anti")
            )
        responses = land_pending(
            ROUTE_SCHEDULE, build_inbound_requests(active_trips, destinations, settings)
        )
        requests = build_inbound_requests(trips, destinations, settings)
        returns = join_decoded_responses(requests, responses, ROUTE_SCHEDULE, settings)

        calls = union_directions(departures, returns)
        if stop_at_bad_flight:
            (retained_calls,) = filter_before_stops(
                materialize(find_stopping_calls(calls)), calls
            )
            routes = parse_times(listed_flights(retained_calls))
        else:
            routes = extract_valid_flights(calls)
        land_pending(QUOTE, materialize(build_route_fare_requests(routes, settings)))
        return self.read().transform(trip_filter), calls


def _split_into_batches(requests: DataFrame, service: Service) -> list[DataFrame]:
    """Split the requests into disjoint batches of up to roughly `calls_per_save` rows.

    A single shuffle distributes all requests across the service's tasks. Each batch is then a
    partition directory with one file per task, so it runs in a single stage and its cost does not
    depend on the number of batches.
    """
    num_batches = ceil(requests.count() / service.calls_per_save)
    distributed = distribute_requests(requests, service)
    if num_batches <= 1:
        return [distributed] * num_batches
    batch_index = pmod(xxhash64(*requests.columns), lit(num_batches))
    partitioned = snapshot(
        distributed.withColumn("portion", batch_index), partition_by="portion"
    )
    return [
        partitioned.where(col("portion") == index).drop("portion")
        for index in range(num_batches)
    ]
