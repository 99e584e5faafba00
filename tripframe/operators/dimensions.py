"""Airport and airline dimension tables.

The first record seen for a code is kept as is; later records never update any of its fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    inline,
    lit,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from tripframe.scaling.picks import first_per_key
from tripframe.schemas import DEFAULT_RECORD_SCHEMAS, RecordSchemas, build_schema
from tripframe.sources.responses import decode_schedules, explode_list

_LINEAGE_COLUMNS = ("source", "response_id", "received_at")
# Within the same second, `source` sorts departure responses before route responses.
_OCCURRENCE_ORDER = ("received_at", "source", "response_id", "pos")


def get_first_records(records: DataFrame) -> DataFrame:
    """Deduplicate flat records by code, keeping the first seen (lowest `record_id`)."""
    return first_per_key(records.dropna(subset="fs"), ["fs"], ["record_id"]).drop(
        "record_id"
    )


def sightings(
    responses: DataFrame, appendix_list: str, schema: StructType
) -> DataFrame:
    """Extract every record that has a code from one appendix list ('airports' or 'airlines').

    `responses` is the output of `union_schedule_responses`. Duplicate deliveries of a response are
    counted once.
    """
    return _explode_occurrences(
        decode_schedules(responses, **{appendix_list: schema}), appendix_list
    )


def extract_all_occurrences(
    responses: DataFrame, schemas: RecordSchemas = DEFAULT_RECORD_SCHEMAS
) -> DataFrame:
    """Extract the `sightings` of both lists in a single pass; `kind` is 'airport' or 'airline'."""

    def align_list_schema(kind: str, source_schema: StructType) -> Column:
        def widen_record(record: Column) -> Column:
            field_names = build_schema(schemas.airport, schemas.airline).names
            values = [
                (record[name] if name in source_schema.names else lit(None)).alias(name)
                for name in field_names
            ]
            return struct(*values, lit(kind).alias("kind"))

        aligned_records = transform(f"{kind}s", widen_record)
        return struct(lit(kind).alias("list"), aligned_records.alias("records"))

    decoded = decode_schedules(
        responses, airports=schemas.airport, airlines=schemas.airline
    )
    appendix_lists = inline(
        array(
            align_list_schema("airport", schemas.airport),
            align_list_schema("airline", schemas.airline),
        )
    )
    return _explode_occurrences(
        decoded.select(*_LINEAGE_COLUMNS, appendix_lists), "records", "list"
    )


def _explode_occurrences(
    decoded: DataFrame, appendix_list: str, *extra_keys: str
) -> DataFrame:
    deduplicated = (
        decoded.where(array_size(appendix_list) > 0)
        .select(*_LINEAGE_COLUMNS, *extra_keys, appendix_list)
        .dropDuplicates([*_LINEAGE_COLUMNS, *extra_keys])
    )
    return explode_list(deduplicated, appendix_list, *_LINEAGE_COLUMNS).dropna(
        subset="fs"
    )


def get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return each code's first occurrence, with `first_seen_at` and a `sightings` count."""
    earliest = first_per_key(
        occurrences, ["fs"], _OCCURRENCE_ORDER, sightings=count("*")
    )
    return earliest.select(
        *_record_columns(occurrences),
        col("received_at").alias("first_seen_at"),
        "sightings",
    )


def find_record_conflicts(occurrences: DataFrame) -> DataFrame:
    """Return the most frequent version of each code with conflicts, and whether it came first."""
    versions = occurrences.groupBy(*_record_columns(occurrences)).agg(
        count("*").alias("usual_sightings"),
        (-count("*")).alias("rarity"),
        F.min(struct(*_OCCURRENCE_ORDER)).alias("debut"),
    )
    most_frequent = first_per_key(
        versions,
        ["fs"],
        ["rarity", "debut"],
        versions=count("*"),
        sightings=F.sum("usual_sightings"),
        first_debut=F.min("debut"),
    )
    return most_frequent.where(col("versions") > 1).select(
        "fs",
        "versions",
        "sightings",
        "usual_sightings",
        *[name for name in _record_columns(occurrences) if name != "fs"],
        (col("debut") == col("first_debut")).alias("first_is_usual"),
    )


def _record_columns(occurrences: DataFrame) -> list[str]:
    return [name for name in occurrences.columns if name not in _OCCURRENCE_ORDER]


def get_first_records_per_trip(calls: DataFrame, appendix_list: str) -> DataFrame:
    """Return the first record per trip and code in decoded calls, with its source `call`."""
    records = explode_list(calls, appendix_list, "trip_id", "call").dropna(subset="fs")
    return first_per_key(records, ["trip_id", "fs"], ["call", "pos"]).drop("pos")
