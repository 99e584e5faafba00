"""Strict JSON parsing, with support for keys that the schema does not declare.

By default, Spark's JSON functions stop after the first value and return partial results for
malformed input. A truncated response or two concatenated lines must parse to null instead.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from tripframe.functions.columns import ColumnOrName, as_column, let
from tripframe.schemas import (
    EXTRA_FIELDS,
    FURTHER_KEYS,
    STRING,
    STRINGS,
    VOID,
    build_schema,
)

ASCII_ONLY = {"writeNonAsciiCharacterAsCodePoint": "true"}

_STRICT_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_SENTINEL_KEY = "_end_of_text"

# Any value can be parsed as a string: Spark returns the content of strings and the JSON text of
# other types. To distinguish the two in such a *raw* value, strings are prefixed with this marker.
_STRING_MARKER = "'"
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
_UP_TO_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}(?=\s*+:))*+")'
_RAW_VALUES = MapType(STRING, STRING)


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse `text` with `schema`, returning null unless it is exactly one complete JSON object.

    For duplicate keys the last value is used, and a type mismatch nulls only the affected value. A
    struct with the FURTHER_KEYS field collects all undeclared entries there. Declare a key as void
    to exclude it from that field without parsing its value.

    The text is wrapped in an array between two sentinels, and is complete only if the parser finds
    both. The sentinels hold the text's hash, so the text itself cannot contain them. A single
    `from_json` is fast, but it cannot distinguish syntax errors from type mismatches and loses its
    position on either. The few records it flags as corrupt fall back to level-by-level parsing.
    Extra keys require a second `from_json`, which parses their objects as maps.

    The result is a generator expression that yields one row per input row. This stops the optimizer
    from inlining the parse into every filter and column that references it.
    """

    def finalize(parsed: Column) -> Column:
        if not _has_extra_keys(schema):
            return parsed.dropFields(_SENTINEL_KEY)
        raw_maps = from_json(_mark_strings(text), _raw_map_schema(schema))
        return let(raw_maps, lambda raw: _with_extra_keys(parsed, raw, schema))

    element_type = build_schema(_declared_schema(schema), **{_SENTINEL_KEY: STRING})
    return _parse_single_pass(
        text, element_type, finalize, _parse_by_level(text, schema)
    )


def _has_extra_keys(schema: DataType) -> bool:
    return FURTHER_KEYS.simpleString() in schema.simpleString()


def _declared_schema(schema: DataType) -> DataType:
    """Return the schema with only the fields that are parsed by name."""
    if not _has_extra_keys(schema):
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(_declared_schema(schema.elementType))
    fields = [
        field for field in schema if field != FURTHER_KEYS and field.dataType != VOID
    ]
    return build_schema(
        **{field.name: _declared_schema(field.dataType) for field in fields}
    )


def _raw_map_schema(schema: DataType) -> DataType:
    """Prune the schema to the outermost structs with extra keys, typed as maps of raw values."""
    if isinstance(schema, ArrayType):
        return ArrayType(_raw_map_schema(schema.elementType))
    if FURTHER_KEYS in schema.fields:
        return _RAW_VALUES
    return build_schema(
        **{
            f.name: _raw_map_schema(f.dataType)
            for f in schema
            if _has_extra_keys(f.dataType)
        }
    )


def _with_extra_keys(parsed: Column, raw: Column, schema: DataType) -> Column:
    """Merge the `_declared_schema` and `_raw_map_schema` parses into one value of `schema`."""
    if isinstance(schema, ArrayType):
        return zip_with(
            parsed,
            raw,
            lambda item, raw_item: _with_extra_keys(item, raw_item, schema.elementType),
        )

    def build_field(field: StructField) -> Column:
        if field == FURTHER_KEYS:
            return _extra_entries(raw, schema)
        if not _has_extra_keys(field.dataType):
            return lit(None) if field.dataType == VOID else parsed[field.name]
        if FURTHER_KEYS not in schema.fields:
            return _with_extra_keys(parsed[field.name], raw[field.name], field.dataType)
        matches = F.filter(map_entries(raw), lambda entry: entry["key"] == field.name)
        return _read(try_element_at(matches, lit(-1))["value"], field.dataType)

    return when(
        parsed.isNotNull(),
        struct(*[build_field(field).alias(field.name) for field in schema]),
    )


def _extra_entries(raw_values: Column, schema: StructType) -> Column:
    declared_keys = [field.name for field in schema if field != FURTHER_KEYS]
    extras = F.filter(
        map_entries(raw_values), lambda entry: ~entry["key"].isin(declared_keys)
    )
    return transform(
        extras, lambda entry: entry.withField("value", _to_json_text(entry["value"]))
    )


def parse_json_entries(text: ColumnOrName) -> Column:
    """Like `parse_json_object`, but return all entries in the FURTHER_KEYS format.

    Values may be re-serialized, so their JSON text can differ from the input.
    """

    def to_entries(parsed: Column) -> Column:
        return map_entries(transform_values(parsed, lambda _, value: to_json(value)))

    fallback = _parse_by_level(text, EXTRA_FIELDS)[FURTHER_KEYS.name]
    return _parse_single_pass(
        text, MapType(STRING, VariantType()), to_entries, fallback
    )


def _parse_single_pass(
    text: ColumnOrName,
    element_type: DataType,
    finalize: Callable[[Column], Column],
    fallback: Column,
) -> Column:
    def extract_payload(parsed: Column) -> Column:
        opening, payload, closing = (
            get(parsed["elements"], index) for index in range(3)
        )
        is_complete = (opening[_SENTINEL_KEY].cast("string") == text_hash) & (
            closing[_SENTINEL_KEY].cast("string") == text_hash
        )
        return when(parsed["trouble"].isNotNull(), fallback).when(
            is_complete, finalize(payload)
        )

    text_hash = xxhash64(text).cast("string")
    sentinel = _concat_literals(f'{{"{_SENTINEL_KEY}":"', text_hash, '"}')
    wrapped = _concat_literals(
        '{"elements":[', sentinel, ",", as_column(text), ",", sentinel, "]}"
    )
    schema = build_schema(elements=ArrayType(element_type), trouble=STRING)
    envelope = from_json(
        wrapped, schema, _STRICT_OPTIONS | {"columnNameOfCorruptRecord": "trouble"}
    )
    return explode(transform(array(envelope), extract_payload))


def _parse_by_level(text: ColumnOrName, schema: StructType) -> Column:
    def parse_if_complete(elements: Column) -> Column:
        is_complete = (get(elements, 0) == text_hash) & (get(elements, 2) == text_hash)
        return when(is_complete, _read(get(elements, 1), schema))

    text_hash = xxhash64(text).cast("string")
    envelope = from_json(
        _concat_literals("[", text_hash, ",", _mark_strings(text), ",", text_hash, "]"),
        STRINGS,
        _STRICT_OPTIONS,
    )
    return when(as_column(text).rlike(r"\}\s*+\z"), let(envelope, parse_if_complete))


def _concat_literals(*parts: str | Column) -> Column:
    return concat(*map(lit, parts))


def _read(raw: Column, data_type: DataType) -> Column:
    """Parse a raw value as `data_type`, returning null on a type mismatch."""
    if data_type == VOID:
        return lit(None)
    if isinstance(data_type, StructType):
        return when(raw.startswith("{"), _parse_object(raw, data_type))
    if isinstance(data_type, ArrayType):
        return transform(
            from_json(raw, STRINGS), lambda item: _read(item, data_type.elementType)
        )
    if data_type == STRING:
        return when(raw.startswith(_STRING_MARKER), substr(raw, lit(2))).otherwise(
            _unmark_strings(raw)
        )
    if isinstance(data_type, DoubleType):
        return raw.try_cast(data_type)
    return try_variant_get(
        try_parse_json(_to_json_text(raw)), "$", data_type.simpleString()
    )


def _parse_object(raw: Column, schema: StructType) -> Column:
    declared_keys = [field.name for field in schema if field != FURTHER_KEYS]

    def parse_field(values: Column, field: StructField) -> Column:
        if field != FURTHER_KEYS:
            return _read(values[field.name], field.dataType)
        return _extra_entries(from_json(raw, _RAW_VALUES), schema)

    return let(
        from_json(raw, build_schema(**dict.fromkeys(declared_keys, STRING))),
        lambda values: struct(
            *[parse_field(values, field).alias(field.name) for field in schema]
        ),
    )


def _mark_strings(text: ColumnOrName) -> Column:
    return regexp_replace(
        text, f"{_UP_TO_NEXT_STRING_VALUE}({_REST_OF_STRING})", f"$1{_STRING_MARKER}$2"
    )


def _unmark_strings(raw: Column) -> Column:
    return regexp_replace(
        raw, f"{_UP_TO_NEXT_STRING_VALUE}{_STRING_MARKER}({_REST_OF_STRING})", "$1$2"
    )


def _to_json_text(raw: Column) -> Column:
    quoted = when(raw.startswith(_STRING_MARKER), _to_json_string(substr(raw, lit(2))))
    return coalesce(quoted, _unmark_strings(raw), lit("null"))


def _to_json_string(text: Column) -> Column:
    return btrim(to_json(array(text), ASCII_ONLY), lit("[]"))


def add_json_entries(text: Column, entries: Column) -> Column:
    """Append entries in the FURTHER_KEYS format to the text of a non-empty JSON object.

    Entries are sorted and deduplicated by key, keeping the last occurrence.
    """

    def serialize(sorted_entries: Column) -> Column:
        deduplicated = F.filter(
            sorted_entries,
            lambda entry, i: ~get(sorted_entries, i + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )
        fragments = transform(
            deduplicated,
            lambda entry: _concat_literals(
                ",", _to_json_string(entry["key"]), ":", entry["value"]
            ),
        )
        return array_join(fragments, "")

    def with_index(entry: Column, index: Column) -> Column:
        return struct(entry["key"].alias("key"), index, entry["value"].alias("value"))

    entries_json = let(sort_array(transform(entries, with_index)), serialize)
    return _concat_literals(regexp_replace(text, r"\}\z", ""), entries_json, "}")


def json_number(value: Column) -> Column:
    """Return a double parsed from JSON, or null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value)


def json_type(text: Column) -> Column:
    """Return the JSON type name of a serialized value."""
    return (
        when(text.startswith('"'), "string")
        .when(text.isin("true", "false"), "boolean")
        .when(text == "null", "null")
        .when(text.startswith("["), "array")
        .when(text.startswith("{"), "object")
        .otherwise("number")
    )


def unquote_json(text: Column) -> Column:
    """Decode a JSON string; return values of other types as JSON text."""
    return get(from_json(_concat_literals("[", text, "]"), STRINGS), 0)
