"""Profile the contents of schemaless JSON result files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    count_distinct,
    inline,
    transform,
    when,
)

from tripframe.functions.documents import (
    unquote_json,
    parse_json_entries,
    parse_json_object,
    json_type,
)
from tripframe.scaling.workspace import materialize
from tripframe.schemas import (
    EXTRA_FIELDS,
    INT,
    LONG,
    STRING,
    TABLE_SCHEMAS,
    VOID,
    build_schema,
)

_ROUTE_ID_SCHEMA = build_schema(
    trip_id=LONG, direction=STRING, response_id=LONG, pos=INT
)
_KNOWN_KEYS_SCHEMA = build_schema(**dict.fromkeys(TABLE_SCHEMAS["routes"].names, VOID))


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the well-formed lines and the files that contain each top-level key and JSON type.

    A file has few distinct line schemas, so lines are pre-aggregated by schema before the keys are
    exploded.
    """
    schema_counts = materialize(
        lines.withColumn("entries", parse_json_entries("line_text"))
        .where(col("entries").isNotNull())
        .withColumn("json_key", col("entries.key"))
        .withColumn("json_type", transform("entries.value", json_type))
        .groupBy("file_id", "json_key", "json_type")
        .agg(count("*").alias("lines"), F.min("line_id").alias("line_id"))
    )
    total_lines = schema_counts.agg(F.sum("lines")).scalar()
    entries = inline(array_distinct(arrays_zip("json_key", "json_type")))
    return (
        schema_counts.select("file_id", "lines", "line_id", entries)
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_id").alias("file_count"),
            F.min("line_id").alias("first_line_id"),
        )
        .withColumn("share", col("line_count") / total_lines)
    )


def extract_extra_fields(lines: DataFrame) -> DataFrame:
    """Extract non-null fields outside the routes schema, one row per route and `json_key`.

    Each row has the route's IDs, the `json_type`, a `number_value` for numbers, and a `text_value`
    for strings and booleans. Lines that are not a single complete JSON object are skipped.
    """
    schema = build_schema(_KNOWN_KEYS_SCHEMA, _ROUTE_ID_SCHEMA, EXTRA_FIELDS)
    value = col("value")
    value_type = col("json_type")
    documents = lines.select(parse_json_object("line_text", schema).alias("document"))
    return (
        documents.select("document.*")
        .select(
            *_ROUTE_ID_SCHEMA.names, inline("further_keys").alias("json_key", "value")
        )
        .where(value != "null")
        .withColumn("json_type", json_type(value))
        .withColumn("number_value", when(value_type == "number", value.cast("double")))
        .withColumn(
            "text_value",
            when(value_type.isin("string", "boolean"), unquote_json(value)),
        )
        .drop("value")
    )
