"""Deduplicate and compare reruns. Harvest files are append-only, so reruns duplicate flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tripframe.config import DEFAULT_SEARCH, OUTBOUND, SearchSettings
from tripframe.functions.times import date_of, minutes, time_slot
from tripframe.operators.flights import FLIGHT_KEYS
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.picks import last_per_key

RUN_GAP_MINUTES = 30


def deduplicate_reruns(routes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest route per harvest, direction, flight and date, including `extra_cols`."""
    keys = ["harvest_id", "direction", *FLIGHT_KEYS, "departureDate"]
    routes_with_date = routes.withColumn("departureDate", date_of("departureTime"))
    projected = routes_with_date.select(
        *keys, "route_id", "departureTime", "fetchedAt", *extra_cols
    )
    return last_per_key(projected, keys, ["fetchedAt", "route_id"])


def _with_time_slot(routes: DataFrame) -> DataFrame:
    return routes.withColumn("slot", time_slot("fetchedAt", RUN_GAP_MINUTES))


def _assign_slots_to_runs(
    routes_with_slot: DataFrame, **aggregates: Column
) -> DataFrame:
    """Sessionize each harvest's time slots into runs (`run_no`) and compute per-slot `aggregates`.

    A new run starts when the gap in fetchedAt exceeds RUN_GAP_MINUTES. Such a gap cannot occur
    within a slot, so the window only processes one row per slot instead of all of a harvest's routes.
    """
    slots = routes_with_slot.groupBy("harvest_id", "slot").agg(
        F.min("fetchedAt").alias("opened"),
        F.max("fetchedAt").alias("closed"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    slot_window = Window.partitionBy("harvest_id").orderBy("slot")
    is_new_run = col("opened") - lag("closed").over(slot_window) > minutes(
        RUN_GAP_MINUTES
    )
    run_no = (count_if("jumped").over(slot_window) + 1).cast("int")
    return slots.withColumn("jumped", is_new_run).select(
        "harvest_id", "slot", run_no.alias("run_no"), *aggregates
    )


def schedule_changes(routes: DataFrame) -> DataFrame:
    """Find flights added, dropped or retimed since the harvest's previous run for their date."""
    routes_with_slot = _with_time_slot(routes).withColumn(
        "departureDate", when(col("flightNumber").isNotNull(), date_of("departureTime"))
    )
    join_keys = ["harvest_id", "slot", "departureDate"]
    run_window = Window.partitionBy("harvest_id", "departureDate").orderBy("run_no")
    previous_run = F.max("run_no").over(
        run_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    next_run = F.min("run_no").over(
        run_window.rangeBetween(1, Window.unboundedFollowing)
    )
    comparisons = (
        _assign_slots_to_runs(routes_with_slot, dates=collect_set("departureDate"))
        .withColumn("departureDate", explode("dates"))
        .select(
            *join_keys,
            when(previous_run.isNotNull(), col("run_no")).alias("new_in"),
            next_run.alias("old_in"),
        )
        .dropna(how="all", subset=["new_in", "old_in"])
    )
    flights = routes_with_slot.select(
        *join_keys, *FLIGHT_KEYS, "departureTime", "route_id"
    ).dropna()

    # Each route is the new side of its own run's diff and the old side of the next run's diff.
    diff_sides = array(
        struct(col("new_in").alias("run_no"), lit(True).alias("is_new")),
        struct(col("old_in").alias("run_no"), lit(False).alias("is_new")),
    )
    departure_times = (
        join_lookups(flights, Lookup(comparisons, join_keys), how="inner")
        .select("*", inline(diff_sides))
        .where(col("run_no").isNotNull())
        .groupBy("harvest_id", "run_no", *FLIGHT_KEYS, "departureDate")
        .agg(
            F.min(when(~col("is_new"), col("departureTime"))).alias("old_time"),
            F.min(when(col("is_new"), col("departureTime"))).alias("new_time"),
        )
    )
    change_type = (
        when(col("old_time").isNull(), "added")
        .when(col("new_time").isNull(), "dropped")
        .otherwise("retimed")
    )
    return departure_times.where(~col("old_time").eqNullSafe(col("new_time"))).select(
        "harvest_id",
        "run_no",
        *FLIGHT_KEYS,
        "departureDate",
        change_type.alias("change"),
        "old_time",
        "new_time",
    )


def build_duplicate_report(
    routes: DataFrame, search: SearchSettings = DEFAULT_SEARCH
) -> DataFrame:
    """Count each harvest's runs, and its routes and search pairs before and after deduplication.

    Pairs are counted as first legs times second legs per airport. Only the hours of `search` apply.
    """
    hour = F.hour("departureTime")
    is_first_leg = (col("direction") == OUTBOUND) & hour.between(*search.outbound_hours)
    is_second_leg = hour.between(*search.inbound_hours)

    def build_role(name: str, airport_col: str, condition: Column) -> Column:
        return when(
            condition,
            struct(lit(name).alias("role"), col(airport_col).alias("airport")),
        )

    roles = array(
        build_role("route", "departureAirportFsCode", lit(True)),
        build_role("first", "arrivalAirportFsCode", is_first_leg),
        build_role("second", "departureAirportFsCode", is_second_leg),
    )

    def build_counts(prefix: str, weight: Column) -> list[Column]:
        def count_role(name: str) -> Column:
            return F.sum(when(col("role") == name, weight).otherwise(0))

        pair_count = count_role("first") * count_role("second")
        return [
            count_role("route").alias(f"{prefix}routes"),
            pair_count.alias(f"{prefix}pairs"),
        ]

    measures = ["routes", "distinct_routes", "pairs", "distinct_pairs"]
    totals = (
        routes.groupBy("harvest_id", "direction", *FLIGHT_KEYS, "departureTime")
        .agg(count("*").alias("copies"))
        .select("harvest_id", "copies", inline(roles))
        .groupBy("harvest_id", "airport")
        .agg(*build_counts("", col("copies")), *build_counts("distinct_", lit(1)))
        .groupBy("harvest_id")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    runs = _assign_slots_to_runs(_with_time_slot(routes)).groupBy("harvest_id")
    return merge_join(
        runs.agg(F.max("run_no").cast("long").alias("runs")), totals, ["harvest_id"]
    )
