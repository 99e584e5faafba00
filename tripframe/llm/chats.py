"""Deduplicate cumulative chat logs and render them using only DataFrame functions.

A service that logs the full history with every request stores an n-turn conversation n times.
A rolling hash over each conversation's prefixes identifies the logs that are a prefix of another.
The text is shuffled once, by conversation, and the comparison uses only hashes.

A conversation does not need to fit in one task or one row: very long ones are hashed in slices and
can be rendered in parts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    inline,
    length,
    lit,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from tripframe.functions.columns import let
from tripframe.llm.arrays import prefix_scan
from tripframe.llm.rows import hash128
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.sequences import (
    RunningAggregate,
    aggregate_preceding,
    prepare_ordered_rows,
    total,
)

_CONVERSATION_KEY = ["conv_id"]
_TURN_ORDER = ["is_unnumbered", "turn", "role", "text"]
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    part_turns: int | None = None,
) -> DataFrame:
    """Deduplicate and render conversations from a table of `conv_id`, `turn`, `role` and `text`.

    A conversation is dropped if its roles and texts are a prefix of a longer conversation. Among
    identical conversations, the lowest conv_id is kept. The result has one row per `conv_id`, with
    `n_turns`, the number of identical `copies`, the rendered `text`, and `trained_spans`: the
    offsets of the trained role's texts and closing markers, in code points, end exclusive. By
    default a conversation is rendered whole, as `part` 0. If one might be too large for a row, set
    `part_turns` to split each conversation into parts of that many turns.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by role
    and text, and turns without a number sort last. A null text becomes an empty string, a null role
    becomes the template's `missing_role`, and rows with a null conv_id are dropped. Template markers
    inside a role or text are escaped by inserting a space, so that content cannot inject a turn.
    Other columns are ignored.
    """
    cleaned_df = turns.where(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    ordered_df = prepare_ordered_rows(
        cleaned_df, _CONVERSATION_KEY, _TURN_ORDER, sized_by=cleaned_df
    )
    numbered_df = aggregate_preceding(
        ordered_df, _CONVERSATION_KEY, _TURN_ORDER, position=total(lit(1))
    )
    deduped_df = join_lookups(
        numbered_df,
        Lookup(_maximal_conversations(numbered_df), _CONVERSATION_KEY),
        how="inner",
        sized_by=cleaned_df,
    )
    part = floor(col("position") / (part_turns or float("inf"))).alias("part")
    sorted_turns = sort_array(collect_list(struct("position", "role", "text"))).alias(
        "said"
    )
    return _render(
        deduped_df.groupBy("conv_id", part, "copies").agg(sorted_turns), template
    )


def _maximal_conversations(numbered_df: DataFrame) -> DataFrame:
    """Return `conv_id` and `copies` for the conversations that are not a prefix of a longer one.

    The hash of a prefix is the XOR of its turns' hashes, each salted with the turn's position.
    """

    def running_xor(half: str) -> RunningAggregate:
        def merge(left: Column, right: Column) -> Column:
            return zeroifnull(left).bitwiseXOR(zeroifnull(right))

        return RunningAggregate(col("digest")[half], bit_xor, merge)

    hashed_df = numbered_df.withColumn("digest", hash128("position", "role", "text"))
    prefix_aggs = {half: running_xor(half) for half in _HASH_HALVES}
    prefix_hashes_df = aggregate_preceding(
        hashed_df, _CONVERSATION_KEY, ["position"], **prefix_aggs
    ).select(*_HASH_HALVES)
    full_hashes_df = (
        hashed_df.groupBy("conv_id")
        .agg(*[bit_xor(agg.value).alias(half) for half, agg in prefix_aggs.items()])
        .groupBy(*_HASH_HALVES)
        .agg(F.min("conv_id").alias("conv_id"), count("*").alias("copies"))
    )
    return merge_join(
        full_hashes_df, prefix_hashes_df.distinct(), _HASH_HALVES, "left_anti"
    ).drop(*_HASH_HALVES)


def _render(parts_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def escape_markers(text: Column) -> Column:
        for marker in filter(None, (template.opening, template.closing)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def format_turn(turn: Column) -> Column:
        role = turn["role"]
        return struct(
            concat(lit(template.opening), escape_markers(role), lit("\n")).alias(
                "head"
            ),
            concat(escape_markers(turn["text"]), lit(template.closing + "\n")).alias(
                "body"
            ),
            (role == template.trained_role).alias("is_trained"),
        )

    def get_trained_span(turn: Column, end: Column) -> Column:
        span = struct(
            (end - length(turn["body"])).alias("start"), (end - 1).alias("end")
        )
        return when(turn["is_trained"], span)

    def assemble_chat(formatted_turns: Column) -> Column:
        texts = transform(
            formatted_turns, lambda turn: concat(turn["head"], turn["body"])
        )
        end_offsets = prefix_scan(transform(texts, lambda text: length(text)))
        spans = array_compact(zip_with(formatted_turns, end_offsets, get_trained_span))
        return struct(array_join(texts, "").alias("text"), spans.alias("trained_spans"))

    chat = let(transform("said", format_turn), assemble_chat).alias("chat")
    n_turns = size("said").cast("long").alias("n_turns")
    return parts_df.select("conv_id", "part", n_turns, "copies", inline(array(chat)))
