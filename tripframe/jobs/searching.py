"""Persist search results, and run the end-to-end pipeline from trips to itineraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tripframe.config import (
    DEFAULT_HARVEST,
    DEFAULT_SEARCH,
    LOWCOST_NAMES,
    HarvestSettings,
    SearchSettings,
)
from tripframe.jobs.harvesting import harvest_and_load
from tripframe.operators.enrich import LowCostNames
from tripframe.operators.itineraries import find_itineraries, order_by_total_fare
from tripframe.scaling.joins import drop_existing_keys
from tripframe.schemas import ITINERARY
from tripframe.sources.batch_tables import BatchTable
from tripframe.sources.responses import Landed


class ItineraryTable(BatchTable):
    """A persistent table of itineraries, created on first use, with one batch per search."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ITINERARY)

    def append_search(
        self,
        routes: DataFrame,
        lowcost_names: LowCostNames = LOWCOST_NAMES,
        search_settings: SearchSettings = DEFAULT_SEARCH,
    ) -> int:
        """Search the routes, append the result and return its batch number."""
        return self.append(find_itineraries(routes, lowcost_names, search_settings))

    def unsearched(self, routes: DataFrame) -> DataFrame:
        """Return the routes of harvests that have no stored itinerary yet."""
        return drop_existing_keys(routes, self.read(), ["harvest_id"])

    def cheapest_first(self, batch: int) -> DataFrame:
        """Return the stored itineraries of one search, sorted by ascending total fare."""
        # Stored rows can be exact duplicates, so break ties by their position in the files.
        return order_by_total_fare(
            self.read_batch(batch), [monotonically_increasing_id()]
        )


def trips_to_itineraries(
    trips: DataFrame,
    landed: Landed,
    output_dir: str,
    lowcost_names: LowCostNames = LOWCOST_NAMES,
    settings: HarvestSettings = DEFAULT_HARVEST,
    search_settings: SearchSettings = DEFAULT_SEARCH,
) -> DataFrame:
    """Harvest, load and search the trips; return their itineraries, cheapest first.

    Each trip's id is used as its harvest id. The itineraries are appended to output_dir/itineraries.
    """
    routes = harvest_and_load(trips, landed, output_dir, settings)
    table = ItineraryTable(trips.sparkSession, f"{output_dir}/itineraries")
    return table.cheapest_first(
        table.append_search(routes, lowcost_names, search_settings)
    )
