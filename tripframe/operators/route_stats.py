"""Route-level statistics. Duplicate routes are counted unless otherwise noted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping_id,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tripframe.config import LOWCOST_NAMES, OUTBOUND
from tripframe.functions.fares import normalize_fare
from tripframe.functions.geo import great_circle_km
from tripframe.functions.labels import flight_id
from tripframe.functions.times import date_of, minutes_between, month_of
from tripframe.operators.enrich import LowCostNames, flag_low_cost
from tripframe.operators.flights import AIRPORT_CODE_COLUMNS, FLIGHT_KEYS
from tripframe.operators.legs import filter_direction
from tripframe.scaling.joins import join_lookups, merge_join, build_aggregate_lookup
from tripframe.scaling.picks import median_per_key

ROLLUP_LABEL = "(all)"
COORDINATE_COLUMNS = (
    "departure_latitude",
    "departure_longitude",
    "arrival_latitude",
    "arrival_longitude",
)


def fare_outliers(
    routes: DataFrame, factor: float = 3, min_group_size: int = 5
) -> DataFrame:
    """Find routes priced more than `factor` times above or below their airport pair's median."""
    fares = routes.select("route_id", *AIRPORT_CODE_COLUMNS, "minFare").dropna(
        subset="minFare"
    )
    histogram = fares.groupBy(*AIRPORT_CODE_COLUMNS, "minFare").count()
    medians = median_per_key(
        histogram, AIRPORT_CODE_COLUMNS, "minFare", "count", group_size=F.sum("count")
    )
    medians = medians.where(col("group_size") >= min_group_size).withColumnRenamed(
        "median", "median_fare"
    )
    fare = col("minFare")
    median = col("median_fare")
    outlier_kind = when(fare > factor * median, "high").when(
        factor * fare < median, "low"
    )
    fares_with_median = join_lookups(
        fares, build_aggregate_lookup(medians, AIRPORT_CODE_COLUMNS), how="inner"
    )
    return fares_with_median.withColumn("kind", outlier_kind).where(
        col("kind").isNotNull()
    )


def fare_per_km(
    routes: DataFrame, lowcost_names: LowCostNames = LOWCOST_NAMES, band_km: int = 500
) -> DataFrame:
    """Compute the outbound fare per kilometre by home airport, distance band and low-cost flag."""
    routes_with_distance = flag_low_cost(
        filter_direction(routes, OUTBOUND), lowcost_names
    ).select(
        col("departureAirportFsCode").alias("home"),
        "is_lowcost",
        normalize_fare("minFare").alias("fare"),
        great_circle_km(*COORDINATE_COLUMNS).alias("km"),
    )
    distance_band = (floor(col("km") / band_km) * band_km).cast("int").alias("band_km")
    return (
        routes_with_distance.where(col("fare").isNotNull() & (col("km") > 0))
        .groupBy("home", distance_band, "is_lowcost")
        .agg(
            count("*").alias("routes"),
            avg("km").alias("mean_km"),
            (F.sum("fare") / F.sum("km")).alias("fare_per_km"),
        )
    )


def lowcost_share_rollup(
    routes: DataFrame, lowcost_names: LowCostNames = LOWCOST_NAMES
) -> DataFrame:
    """Roll up outbound routes by home airport, country and month; `depth` 0 is the grand total."""
    dimensions = {
        "home": col("departureAirportFsCode"),
        "country": coalesce("arrival_countryName", lit("(unknown)")),
        "flight_month": month_of("departureTime"),
    }
    fare = normalize_fare("minFare")
    # Pre-aggregate because rollup replicates its input once per grouping set.
    preaggregated = (
        flag_low_cost(filter_direction(routes, OUTBOUND), lowcost_names)
        .withColumns(dimensions)
        .groupBy(*dimensions, "arrivalAirportFsCode")
        .agg(
            count("*").alias("routes"),
            count_if(col("is_lowcost") == "Y").alias("lowcost"),
            count(fare).alias("priced"),
            F.sum(fare).alias("fares"),
        )
    )
    measures = {
        "routes": F.sum("routes"),
        "destinations": count_distinct("arrivalAirportFsCode"),
        "lowcost_share": F.sum("lowcost") / F.sum("routes"),
        "mean_fare": try_divide(F.sum("fares"), F.sum("priced")),
    }
    depth = (len(dimensions) - bit_count(grouping_id())).alias("depth")
    totals = preaggregated.rollup(*dimensions).agg(
        depth, *[m.alias(name) for name, m in measures.items()]
    )
    return totals.select("depth", *dimensions, *measures).fillna(
        ROLLUP_LABEL, list(dimensions)
    )


def flight_id_collisions(routes: DataFrame) -> DataFrame:
    """Find flight IDs shared by multiple combinations of carrier, number and airport pair."""
    flight_id_col = flight_id("carrierFsCode", "flightNumber", "departureTime").alias(
        "flight_id"
    )
    routes_with_number = routes.dropna(subset="flightNumber")
    routes_with_id = routes_with_number.select(
        flight_id_col, "route_id", "harvest_id", *FLIGHT_KEYS
    )
    collisions = (
        routes_with_id.groupBy("flight_id", *FLIGHT_KEYS)
        .count()
        .groupBy("flight_id")
        .agg(
            count("*").alias("flights"),
            count_distinct("carrierFsCode").alias("carriers"),
            F.sum("count").alias("routes"),
        )
        .where(col("flights") > 1)
    )
    # Harvest cardinality is close to the route count, so count harvests only for colliding IDs.
    colliding_routes = join_lookups(
        routes_with_id, build_aggregate_lookup(collisions, ["flight_id"]), how="inner"
    )
    harvest_count = count_distinct("harvest_id").alias("harvests")
    return colliding_routes.groupBy(*collisions.columns).agg(harvest_count)


def estimate_flying_times(routes: DataFrame) -> DataFrame:
    """Estimate the flight duration and time zone offset per airport pair and month.

    Timestamps are local, so the apparent duration is the actual duration plus the offset in one
    direction and minus it in the other. Both are derived from each direction's median
    `clock_minutes`. Only nonstop flights on pairs served in both directions that month are included.
    """
    keys = ["flight_month", "origin", "dest"]
    histogram = (
        routes.where((col("stops") == 0) & col("arrivalTime").isNotNull())
        .groupBy(
            month_of("departureTime").alias("flight_month"),
            col("departureAirportFsCode").alias("origin"),
            col("arrivalAirportFsCode").alias("dest"),
            minutes_between("departureTime", "arrivalTime").alias("minutes"),
        )
        .count()
    )
    medians = median_per_key(histogram, keys, "minutes", "count", routes=F.sum("count"))
    reverse_medians = medians.toDF(
        "flight_month", "dest", "origin", "median_back", "routes_back"
    )
    return merge_join(medians, reverse_medians, keys).select(
        *keys,
        "routes",
        "routes_back",
        col("median").alias("clock_minutes"),
        ((col("median") + col("median_back")) / 2).alias("flying_minutes"),
        ((col("median") - col("median_back")) / 2).alias("clock_ahead_minutes"),
    )


def lowcost_name_gaps(
    routes: DataFrame, lowcost_names: LowCostNames = LOWCOST_NAMES
) -> DataFrame:
    """Find unlisted name variants of carriers that also appear under a listed low-cost name.

    Names are matched exactly, so a changed or padded name silently loses its low-cost flag.
    `listed_name` is the carrier's most frequent listed name, and `share` is the variant's fraction
    of the carrier's routes. Null names count towards that total but are not reported as variants.
    """
    name_counts = routes.groupBy("carrierFsCode", "carrier_name").agg(
        count("*").alias("routes")
    )
    is_listed = col("is_lowcost") == "Y"
    sort_key = struct((-col("routes")).alias("rarity"), "carrier_name")
    carrier_window = Window.partitionBy("carrierFsCode")
    name_stats = flag_low_cost(name_counts, lowcost_names).withColumns(
        {
            "listed_name": F.min(when(is_listed, sort_key)).over(carrier_window)[
                "carrier_name"
            ],
            "share": col("routes") / F.sum("routes").over(carrier_window),
        }
    )
    unlisted_names = name_stats.where(~is_listed).dropna(
        subset=["listed_name", "carrier_name"]
    )
    return unlisted_names.select(
        "carrierFsCode", "carrier_name", "listed_name", "routes", "share"
    )


def estimate_distinct_flights(
    routes: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count routes and approximate distinct flights per departure airport, monthly and overall.

    Each flight has a single date, so months are disjoint and their estimates can be summed.
    """
    flight_hash = xxhash64(*FLIGHT_KEYS, date_of("departureTime"))
    monthly_counts = routes.groupBy(
        "departureAirportFsCode", month_of("departureTime").alias("month")
    ).agg(
        count("*").alias("routes"),
        approx_count_distinct(flight_hash, relative_error).alias("flights"),
    )
    return (
        monthly_counts.withColumn(
            "flight_month", explode(array("month", lit(ROLLUP_LABEL)))
        )
        .groupBy("departureAirportFsCode", "flight_month")
        .agg(F.sum("routes").alias("routes"), F.sum("flights").alias("flights"))
    )


def busiest_routes(routes: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find carrier and airport pair combinations with at least `min_share` of all routes.

    Key cardinality is low relative to the row count, so each task's partial aggregates are as
    small as a sketch would be, and `estimated_routes` is exact.
    """
    total_routes = routes.count()
    return (
        routes.groupBy("carrierFsCode", *AIRPORT_CODE_COLUMNS)
        .agg(count("*").alias("estimated_routes"))
        .where(col("estimated_routes") >= min_share * total_routes)
        .withColumn("total_routes", lit(total_routes).cast("long"))
    )


def summarize_load(loaded_routes: DataFrame) -> DataFrame:
    """Compute control totals per source file, direction and date for reconciling a route load."""
    departure_date = date_of("departureTime").alias("departureDate")
    return loaded_routes.groupBy("file_id", "direction", departure_date).agg(
        count("*").alias("routes"),
        count("minFare").alias("priced"),
        zeroifnull(F.sum("minFare")).alias("fare_sum"),
        F.max("fetchedAt").alias("last_fetched_at"),
    )
