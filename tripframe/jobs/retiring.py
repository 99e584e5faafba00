"""Archive expired harvests so that the live routes table does not grow indefinitely."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from tripframe.functions.times import timestamp_ntz_lit
from tripframe.scaling.joins import (
    join_lookups,
    drop_existing_keys,
    build_aggregate_lookup,
)
from tripframe.schemas import (
    DATE,
    DEFAULT_RECORD_SCHEMAS,
    ROUTE_IDS,
    RecordSchemas,
    build_schema,
)
from tripframe.sources.batch_tables import BatchTable


def find_expired_harvests(routes: DataFrame, cutoff_date: date) -> DataFrame:
    """Return each `harvest_id` whose routes all have a non-null departure before `cutoff_date`."""
    has_departed = col("departureTime") < timestamp_ntz_lit(
        datetime.combine(cutoff_date, time())
    )
    harvests = routes.dropna(subset="harvest_id").groupBy("harvest_id")
    flagged = harvests.agg(bool_and(has_departed.eqNullSafe(True)).alias("is_flown"))
    return flagged.where("is_flown").select("harvest_id")


class RouteStore:
    """Live and archived routes, stored as two tables in a directory. Supports one writer at a time.

    A retirement writes two batches with the same number: first the expired harvests to the archive,
    then the rest as the new live table. It commits once the second batch is complete, so readers
    find every route in exactly one table, and the next write completes an interrupted retirement.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        records: RecordSchemas = DEFAULT_RECORD_SCHEMAS,
    ):
        schema = build_schema(ROUTE_IDS, records.route)
        self._live = BatchTable(spark, f"{base_dir}/live", schema)
        self._archive = BatchTable(
            spark, f"{base_dir}/archive", build_schema(schema, retired_on=DATE)
        )

    def add(self, routes: DataFrame) -> None:
        """Append routes whose `route_id` is in neither table to the live table. Idempotent."""
        self._finish_retirement()
        if self._live.batches():
            routes = drop_existing_keys(routes, self.everything(), ["route_id"])
        self._live.append(routes)

    def retire(self, cutoff_date: date) -> int:
        """Archive all routes of the expired harvests, and return the number of harvests archived."""
        self._finish_retirement()
        expired = find_expired_harvests(self.live(), cutoff_date).withColumn(
            "retired_on", lit(cutoff_date)
        )
        lookup = build_aggregate_lookup(expired, ["harvest_id"])
        if count := lookup.table.count():
            self._archive.append(
                join_lookups(self.live(), lookup, how="inner"), self._live.next_batch()
            )
            self._finish_retirement()
        return count

    def _finish_retirement(self) -> None:
        batch = self._live.next_batch()
        superseded_batches = self._batches_in_force()
        if self._archive.has(batch):
            remaining = drop_existing_keys(
                self.live(), self._archive.read_batch(batch), ["harvest_id"]
            )
            self._live.append(remaining, batch)
            self._live.discard_own(superseded_batches)

    def _retirements(self) -> list[int]:
        first_uncommitted = self._live.next_batch()
        return [batch for batch in self._archive.batches() if batch < first_uncommitted]

    def _batches_in_force(self) -> list[int]:
        latest_retirement = max(self._retirements(), default=0)
        return [batch for batch in self._live.batches() if batch >= latest_retirement]

    def live(self) -> DataFrame:
        """Return the searchable routes. Call again after a retirement, which may delete their files."""
        return self._live.read_numbered(self._batches_in_force()).drop("batch")

    def archive(self) -> DataFrame:
        """Return the archived routes with all their columns plus the `retired_on` date."""
        return self._archive.read_numbered(self._retirements()).drop("batch")

    def everything(self) -> DataFrame:
        """Return the union of both tables, with `place` set to 'live' or 'archive'."""
        live = self.live().withColumn("place", lit("live"))
        archive = self.archive().withColumn("place", lit("archive"))
        return live.unionByName(archive, allowMissingColumns=True)

    def outdated_folders(self) -> list[str]:
        """Return the paths of superseded live batches from earlier runs, which are safe to delete."""
        outdated = set(self._live.batches()).difference(self._batches_in_force())
        return [f"{self._live.path}/batch={batch}" for batch in sorted(outdated)]
