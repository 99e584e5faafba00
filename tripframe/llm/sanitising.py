"""Information-theoretic PII sanitisation, using only built-in DataFrame functions.

Masking an address is not enough if the surrounding words identify the same person. Following
Sánchez and Batet, "C-sanitized" (2016), an entity c has information content -log p(c), of which a
term t discloses log(p(c | t) / p(c)). The disclosed fraction is the term's *disclosure*, at most 1.
All probabilities are relative document frequencies over the whole corpus.

Only documents that contain an entity are materialised and shuffled. The rest are scanned for term
counts and passed through unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripframe.functions.columns import let
from tripframe.llm.arrays import sorted_contains
from tripframe.llm.rows import unwrap_rows, hash128, wrap_rows
from tripframe.llm.spans import (
    IDENTIFIER_KINDS,
    EntityKind,
    find_entity_spans,
    has_entity,
    sort_spans,
    find_pattern_spans,
    empty_spans,
    replace_spans,
    drop_nested_spans,
)
from tripframe.scaling.joins import Lookup, join_lookups, merge_join
from tripframe.scaling.workspace import snapshot

REDACTION_PLACEHOLDER = "[REMOVED]"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def first_letters(term: Column) -> Column:
    """Generalise a term to its two-character prefix: "quayside" becomes "qu*"."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity kinds to protect and the disclosure threshold to enforce.

    A term discloses an entity if its disclosure is at least `max_disclosure`, even if they co-occur
    only once, because a unique word identifies its document. `generalise` maps a lower-case term to
    a broader one, so that such words rarely need to be redacted entirely.
    """

    kinds: Sequence[EntityKind] = IDENTIFIER_KINDS
    max_disclosure: float = 0.9
    generalise: Callable[[Column], Column] = first_letters


def sanitise(
    documents: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    *,
    text_column: str = "text"
) -> DataFrame:
    """Add a `spans` column locating PII and a `sanitised` column with those spans masked.

    Entities are replaced by a placeholder for their kind, such as "[EMAIL]". A term that discloses
    an entity in the same document gets a span of kind "term". It is generalised, or redacted if the
    generalised term also discloses one. Documents without entities, including null and empty texts,
    have no spans and are unchanged. Duplicate rows are preserved, and existing columns with the
    output names are overwritten.
    """
    wrapped_df = wrap_rows(documents, text=col(text_column))
    text = col("text")
    has_pii = has_entity(text, policy.kinds)
    pii_df = snapshot(
        wrapped_df.where(has_pii).select(
            "row",
            find_entity_spans(text, policy.kinds).alias("spans"),
            hash128(text).alias("digest"),
        )
    ).withColumn("text", col("row")[text_column])

    disclosing_terms = _find_disclosing_terms(wrapped_df, pii_df, policy)
    masked_df = (
        join_lookups(pii_df, Lookup(disclosing_terms, ["digest"]))
        .withColumn("spans", _add_term_spans(policy))
        .select("row", "spans", replace_spans(text, col("spans")).alias("sanitised"))
    )
    unchanged_df = wrapped_df.where(~has_pii).select("row", empty_spans(), "text")
    return unwrap_rows(masked_df.union(unchanged_df), "spans", "sanitised")


def _extract_terms(policy: SanitisationPolicy) -> Column:
    """Return the distinct lower-case terms in `text` and their generalisations."""
    distinct_terms = array_distinct(
        regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0)
    )
    return let(
        distinct_terms,
        lambda terms: array_union(terms, transform(terms, policy.generalise)),
    )


def _entity_groups(pii_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Map each text `digest` to its entity groups, with row counts per text and per group.

    The group key, `circle`, is a hash of the set of texts that contain an entity. `copies` counts
    the rows with this text and `circle_rows` the rows in the group. Entities in the same group are
    disclosed by the same terms, so a directory listing thousands of addresses is paired with its
    terms only once.
    """

    def entity_key(span: Column) -> Column:
        normalised = [
            when(span["kind"] == k.name, k.identity(span["value"]))
            for k in policy.kinds
        ]
        return concat_ws(":", span["kind"], *normalised)

    entities = explode(array_distinct(transform("spans", entity_key)))
    mentions = snapshot(
        pii_df.select("digest", entities.alias("entity"))
        .groupBy("digest", "entity")
        .agg(count("*").alias("copies"))
    )
    groups = mentions.groupBy("entity").agg(
        bit_xor(xxhash64("digest")).alias("circle"),
        F.sum("copies").alias("circle_rows"),
    )
    members = join_lookups(mentions, Lookup(snapshot(groups), ["entity"]), how="inner")
    return members.select("digest", "copies", "circle", "circle_rows").distinct()


def _find_disclosing_terms(
    corpus_df: DataFrame, pii_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return, per text `digest`, the sorted terms that disclose its entities, as `revealing`."""
    term = explode(_extract_terms(policy)).alias("term")
    texts = pii_df.select("digest", "text").distinct()
    members = snapshot(merge_join(_entity_groups(pii_df, policy), texts, ["digest"]))
    cooccurrences = members.select("digest", "copies", "circle", "circle_rows", term)
    joint_counts = snapshot(
        cooccurrences.groupBy("circle", "circle_rows", "term").agg(
            F.sum("copies").alias("joint_rows")
        )
    )
    term_counts = snapshot(
        corpus_df.select(term).groupBy("term").agg(count("*").alias("term_rows"))
    )

    entity_information = log(lit(corpus_df.count()) / col("circle_rows"))
    conditional_information = log(col("term_rows") / col("joint_rows"))
    disclosing_pairs = snapshot(
        join_lookups(joint_counts, Lookup(term_counts, ["term"]), how="inner")
        .where(
            1 - try_divide(conditional_information, entity_information)
            >= policy.max_disclosure
        )
        .select("circle", "term")
    )
    return snapshot(
        join_lookups(
            cooccurrences, Lookup(disclosing_pairs, ["circle", "term"]), how="inner"
        )
        .groupBy("digest")
        .agg(sort_array(collect_set("term")).alias("revealing"))
    )


def _add_term_spans(policy: SanitisationPolicy) -> Column:
    """Merge the entity `spans` with spans for the `revealing` terms not nested inside them."""

    def is_disclosing(term: Column) -> Column:
        return sorted_contains(lower(term), col("revealing"))

    def mask_term(term: Column) -> Column:
        generalised = policy.generalise(lower(term))
        return when(
            ~sorted_contains(generalised, col("revealing")), generalised
        ).otherwise(REDACTION_PLACEHOLDER)

    term_spans = find_pattern_spans(
        col("text"), _TERM_PATTERN, "term", is_disclosing, mask_term
    )
    merged_spans = let(
        sort_spans(concat("spans", term_spans)),
        lambda spans: drop_nested_spans(spans, "term"),
    )
    return when(col("revealing").isNull(), col("spans")).otherwise(merged_spans)
