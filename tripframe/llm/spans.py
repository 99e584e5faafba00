"""Find and replace text spans with column expressions.

A span is a struct of `start` and `end` (code point offsets, end exclusive), `kind`, the matched
`value`, and its `replacement`.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_sort,
    coalesce,
    concat,
    element_at,
    exists,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tripframe.functions.columns import let
from tripframe.llm.arrays import prefix_scan, stretch

SPANS_SCHEMA = (
    "array<struct<start:bigint,end:bigint,kind:string,value:string,replacement:string>>"
)


class EntityKind(NamedTuple):
    """A protected entity type: leftmost, non-overlapping `pattern` matches that pass `accepts`.

    `clue` is a cheaper prefilter regex; texts that do not match it are skipped. `identity`
    normalises different spellings of a value to the same string.
    """

    name: str
    pattern: str
    clue: str = ""
    accepts: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# in time and avoid deep recursion on very long runs of letters or digits.
IDENTIFIER_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        _is_ip_address,
    ),
    EntityKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    EntityKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        _is_phone_number,
        _extract_digits,
    ),
)

# Credential patterns: a value that is quoted or contains a digit, assigned to a sensitive key name;
# the documented formats of common access tokens; and PEM-encoded private keys.
_SECRET_PATTERNS = (
    r"""(?i:(?:api|access|secret)[_-]?key|secret|token|passw(?:or)?d|pwd)["']?[ \t]*+[:=][ \t]*+"""
    r"""(?:"[^"\s]{6,}+"|'[^'\s]{6,}+'|(?=[^\s0-9]{0,64}+[0-9])\S{6,}+)""",
    r"AKIA[0-9A-Z]{16}",
    r"(?<![A-Za-z0-9])(?:gh[pousr]_|xox[abprs]-|sk_live_|Bearer )[A-Za-z0-9._~+/=-]{20,}+",
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]++-----)?",
)
SECRET_KIND = EntityKind("secret", "|".join(_SECRET_PATTERNS), "[:=_-]|AKIA|Bearer")


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return array().cast(SPANS_SCHEMA)


def find_pattern_spans(
    text: Column,
    pattern: str,
    kind: str,
    accepts: Callable[[Column], Column],
    replace: Callable[[Column], Column],
) -> Column:
    """Return spans for matches that pass `accepts`. `pattern` must never match an empty string."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        strides = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        matches = zip_with(
            values,
            prefix_scan(strides),
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return transform(
            F.filter(matches, lambda match: accepts(match["value"])),
            lambda match: struct(
                (match["end"] - length(match["value"])).alias("start"),
                match["end"].alias("end"),
                lit(kind).alias("kind"),
                match["value"].alias("value"),
                replace(match["value"]).alias("replacement"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def has_entity(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """Return whether `find_entity_spans` would find any span, without computing offsets."""
    has_match = lit(False)
    for kind in kinds:
        values = regexp_extract_all(text, lit(kind.pattern), 0)
        has_match = has_match | (text.rlike(kind.clue) & exists(values, kind.accepts))
    return coalesce(has_match, lit(False))


def find_entity_spans(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """Return all entity spans with a "[KIND]" replacement, sorted by start, then `kinds` order."""

    def find_kind_spans(kind: EntityKind) -> Column:
        placeholder = lit(f"[{kind.name.upper()}]")
        spans = find_pattern_spans(
            text, kind.pattern, kind.name, kind.accepts, lambda _: placeholder
        )
        return when(text.rlike(kind.clue), spans).otherwise(empty_spans())

    return sort_spans(concat(*map(find_kind_spans, kinds)))


def sort_spans(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(
        spans, lambda left, right: (left["start"] - right["start"]).cast("int")
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset seen before each sorted span, and after the last one."""
    max_ends = prefix_scan(spans["end"], lambda acc, end: greatest(acc, end))
    return array_prepend(max_ends, lit(0).cast("long"))


def drop_nested_spans(spans: Column, kind: str) -> Column:
    """Drop spans of `kind` that are contained in an earlier span. `spans` must be sorted."""
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: (span["kind"] != kind) | (span["end"] > max_ends[i])
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Substitute each sorted span's replacement. All text covered by overlapping spans is removed."""

    # Use a character array for constant-time indexing; substring scans from the start of the text.
    def apply_replacements(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(stretch(chars, start, end), "")

        segments = transform(
            spans,
            lambda span, i: when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            ),
        )
        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(segments, ""), suffix)

    return let(
        split(text, ""),
        lambda chars: let(
            _running_max_end(spans),
            lambda max_ends: apply_replacements(chars, max_ends),
        ),
    )
