"""Exact Jaccard similarity self-join of texts over word shingles.

Based on the token-group matrix of Li, Yu and Koudas, "LES3" (2021): similar documents are grouped,
the matrix stores the union of each group's tokens, and a document probes only the groups whose
union overlaps it enough to contain a match.

Five optimisations scale this to a large corpus without introducing false negatives:

- Documents with identical shingle sets are deduplicated first.
- Prefix filtering: the matrix stores only each set's prefix (its `leading` tokens) under a global
  order that puts frequent shingles last. Matching sets are guaranteed a minimum prefix overlap (see
  `SimilaritySettings`).
- Positional filtering: tokens before a set's first shared prefix token are absent from all of its
  matches. Two sets that both have too many such tokens cannot match, so templated documents are not
  compared with each other.
- For the same reason, the first common token of two matching sets occurs *early* in one of them. A
  token is *late* in a set if it is far more frequent than any of that set's early tokens, and sets
  are never joined on a token that is late in both. This avoids comparing templated documents even
  when each has near duplicates.
- A trial pass compares the members of a large group with one slice of that group, and that slice
  with those of neighbouring groups. Sets connected in this pass are never compared again, so the
  components of a large near-duplicate cluster are found in linear time. Only `jaccard_pairs`, which
  lists every matching pair, has to skip this step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    every,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    reverse,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tripframe.functions.columns import let
from tripframe.graphs.components import connected_components
from tripframe.llm.batches import BATCH_BYTES, limit_batch_bytes, rebatch_by_bytes
from tripframe.llm.rows import top_k_by_count, unwrap_rows, wrap_rows
from tripframe.llm.shingles import intersection_sizes, shingle_sets
from tripframe.llm.tiles import by_tile, lowest_reachable, salt_bucket
from tripframe.scaling.hot_keys import explode_salts
from tripframe.scaling.joins import (
    Lookup,
    join_lookups,
    aggregate_for_join,
    merge_join,
    build_aggregate_lookup,
)
from tripframe.scaling.workspace import snapshot

# Number of one-byte counters in the shingle frequency sketch, independent of corpus size.
_SLOTS = 2**22
# Record only this many of the most frequent shingles, so that most counters stay at zero.
_COMMON_SHINGLES = _SLOTS // 16
# Maximum number of documents per slice, regardless of their length.
_SLICE_DOCUMENTS = 512
# Extend the prefix by one token per this many shingles to filter out chance overlaps.
_SHINGLES_PER_WITNESS = 20
# Minimum number of sets for a component to be split into its own group.
_LARGE_COMPONENT = 16
# A token is late in a set if its frequency exceeds that of every early token by this factor.
_CROWD = 16
# Number of neighbouring groups to probe. Near duplicates that lack a group's token are grouped
# under one of the next most frequent tokens.
_NEIGHBOURS = 8
_ROW = ["id", "text_hash"]


@dataclass(frozen=True)
class SimilaritySettings:
    """Match criteria: `width`-word shingle sets match if 100 * intersection >= `percent` * union.

    The threshold bounds how many of a set's shingles can be missing from a match. The first w
    shingles common to both sets, their *witnesses*, therefore lie within a prefix of each set whose
    length is that bound plus w.
    """

    width: int = 5
    percent: int = 80

    def leading(self, size: int) -> int:
        """Return the prefix length guaranteed to contain the witnesses of all a set's matches."""
        return size * (100 - self.percent) // 100 + 1 + size // _SHINGLES_PER_WITNESS

    def witnesses(self, size: Column) -> Column:
        """Return the minimum prefix overlap between a set and any match, even the smallest."""
        return 1 + floor(size * self.percent / (100 * _SHINGLES_PER_WITNESS))

    def may_link(self, size: Column, own: Column, other_unshared: Column) -> Column:
        """Check whether two sets can match, given the number of unshared shingles in each."""
        return 100 * (size - own) >= self.percent * (size + other_unshared)


class Join(NamedTuple):
    """Similarity join result, with identical shingle sets collapsed to one representative.

    - members: each row's id, `n_shingles` and `representative`, the lowest id with the same set.
    - pairs: matching representatives `low` and `high`, with their `intersection` and `union`.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    slice_shingles: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id` (lowest id in its connected component).

    Null and blank texts have no shingles and never match; rows with a null id never match either.
    Duplicate rows are preserved, and two components that share an id may be merged. Other columns
    are ignored. Each task compares two slices of about `slice_shingles` shingles at a time.
    """
    texts = documents.select(id_column, text_column)
    signatures, sets, candidates, tiles = _build_index(
        texts, similarity, slice_shingles
    )

    sliced = snapshot(_with_slice_counts(candidates, tiles))
    trial_components = connected_components(tiles.links(_trial_probes(sliced)))
    grouped = snapshot(_regroup_by_component(sliced, trial_components))
    edges = tiles.links(snapshot(_build_probes(grouped, similarity)))
    roots = connected_components(edges.union(trial_components)).toDF("id", "root")

    digest_roots = merge_join(sets, roots, ["id"], "left")
    digest_roots = snapshot(
        digest_roots.select("digest", coalesce("root", "id").alias("root"))
    )
    return _assign_roots(signatures, digest_roots).toDF(
        id_column, "n_shingles", "component_id"
    )


def jaccard_pairs(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    slice_shingles: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Join:
    """Return the pairs underlying `jaccard_components`, for auditing or testing higher thresholds.

    A row with a null or blank text, or a null id, is its own representative and appears in no pair.
    Duplicate rows are preserved in `members`, and texts with the same id are not paired with each
    other. Other columns are ignored. Exact duplicates add one row each, but n distinct near
    duplicates produce up to n * (n - 1) / 2 pairs; use `jaccard_components` if only the clusters
    are needed.
    """
    texts = documents.select(id_column, text_column)
    signatures, sets, candidates, tiles = _build_index(
        texts, similarity, slice_shingles
    )
    probes = snapshot(
        _build_probes(candidates.withColumn("is_settled", lit(False)), similarity)
    )
    members = _assign_roots(signatures, sets.select("digest", col("id").alias("root")))
    return Join(
        members.toDF(id_column, "n_shingles", "representative"), tiles.pairs(probes)
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each `jaccard_components` cluster, preserving all columns.

    If several rows share that id, keep one with the minimum text. Rows with a null id are retained.
    """
    doc_id = col(id_column)
    components = jaccard_components(
        documents, similarity, id_column=id_column, text_column=text_column
    )
    duplicate_ids = (
        components.groupBy(doc_id.alias("id"))
        .agg(
            F.min(doc_id > col("component_id")).alias("goes"), count("*").alias("rows")
        )
        .where(col("goes") | (col("rows") > 1))
    )
    lookup = build_aggregate_lookup(duplicate_ids.drop("rows"), ["id"])
    flagged = join_lookups(wrap_rows(documents, id=doc_id.cast("long")), lookup)
    deduplicated = flagged.where(col("goes").isNull()).select("row")
    if not lookup.table.where(~col("goes")).isEmpty():
        min_text_row = min_by("row", struct(col("row")[text_column])).alias("row")
        deduplicated = deduplicated.union(
            flagged.where(~col("goes")).groupBy("id").agg(min_text_row).select("row")
        )
    return unwrap_rows(deduplicated)


def _build_index(
    texts: DataFrame, similarity: SimilaritySettings, slice_shingles: int
) -> tuple[DataFrame, DataFrame, DataFrame, "_Tiles"]:
    """Build the signatures, distinct shingle sets, candidates and tiles from ids and texts."""
    limit_batch_bytes(texts.sparkSession)
    key_columns = {"id": col("id").cast("long"), "text_hash": xxhash64("text")}
    texts = texts.toDF("id", "text").withColumns(key_columns)
    signatures = snapshot(_compute_signatures(texts, similarity))
    sets = snapshot(
        signatures.dropna()
        .groupBy("digest")
        .agg(F.min(struct(*_ROW, "size", "leading")).alias("first"))
        .select("digest", "first.*", monotonically_increasing_id().alias("key"))
    )
    candidates = snapshot(_select_candidates(sets, similarity))
    tiles = _Tiles(_get_candidate_texts(candidates, texts), similarity, slice_shingles)
    return signatures, sets, candidates, tiles


def _assign_roots(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each row's id, size and `root`, looked up by `digest` and defaulting to its id."""
    digest = when(col("id").isNotNull(), col("digest")).alias("digest")
    joined = join_lookups(
        signed.select("id", "size", digest), Lookup(classes, ["digest"])
    )
    return joined.select("id", "size", coalesce("root", "id"))


def _estimate_log_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the log frequency of each slot's most common shingle from repeats within batches.

    This identifies boilerplate without shuffling every shingle. The estimate only determines the
    shingle order, which does not affect the join result.
    """

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, BATCH_BYTES // 2):
            sets = [*shingle_sets(batch["text"].unique(), width)]
            tokens, doc_counts = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.record_batch({"token": tokens, "count": doc_counts - 1}).filter(
                doc_counts > 1
            )

    batch_counts = texts.select("text").mapInArrow(
        count_repeats, "token long, count long"
    )
    counts = snapshot(batch_counts.groupBy("token").agg(F.sum("count").alias("count")))
    slot = pmod("token", lit(_SLOTS)).cast("int")
    log_count = (log2("count") + 1).cast("tinyint")
    top_shingles = (
        top_k_by_count(counts, "token", _COMMON_SHINGLES)
        .select(slot, log_count)
        .toArrow()
    )
    log_frequencies = np.zeros(_SLOTS, np.int8)
    np.maximum.at(
        log_frequencies, *(column.to_numpy() for column in top_shingles.columns)
    )
    return log_frequencies


def _compute_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Compute each row's shingle set `size`, `digest` (null if empty) and prefix (`leading`)."""
    log_frequencies = texts.sparkSession.sparkContext.broadcast(
        _estimate_log_frequencies(texts, similarity.width)
    )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            sizes, digests, prefixes = [], [], []
            for tokens in shingle_sets(batch["text"], similarity.width):
                rarest_first = log_frequencies.value[tokens & (_SLOTS - 1)].argsort(
                    kind="stable"
                )
                sizes.append(len(tokens))
                digests.append(xxh3_128_digest(tokens) if len(tokens) else None)
                prefixes.append(tokens[rarest_first[: similarity.leading(len(tokens))]])
            yield (
                batch.select(_ROW)
                .append_column("size", pa.array(sizes, pa.int64()))
                .append_column("digest", pa.array(digests, pa.binary()))
                .append_column("leading", pa.array(prefixes, pa.list_(pa.int64())))
            )

    schema = "id long, text_hash long, size long, digest binary, leading array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _select_candidates(sets: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Select sets with enough shared prefix `tokens` (sorted rarest first) and assign a `group`.

    `crowded` counts the trailing tokens frequent enough to be late in some set, and `late` counts
    those that are late in this set. The group key is the set's most frequent non-late token, which
    near duplicates tend to share, falling back to its most frequent token overall.

    The first common token of two matching sets is in both prefixes, and all tokens before it are
    unshared. A candidate therefore needs a token that occurs early enough both in itself and in
    some set containing that token. `is_core` marks sets that could match a set with the same number
    of unshared tokens; every matching pair includes at least one core set.
    """
    postings = sets.select("key", posexplode("leading").alias("place", "token"))
    token_stats = postings.groupBy("token").agg(
        count("*").alias("holders"), F.min("place").alias("earliest")
    )
    shared_tokens = snapshot(token_stats.where(col("holders") > 1))
    rarest_first = sort_array(collect_list(struct("holders", "token", "place")))
    tokens_by_set = (
        join_lookups(postings, Lookup(shared_tokens, ["token"]), how="inner")
        .groupBy("key")
        .agg(rarest_first, F.min("place"), F.min("earliest"))
        .toDF("key", "shared", "own", "least")
    )

    def count_frequent_tokens(threshold: Column) -> Column:
        return F.size(F.filter("shared", lambda token: token["holders"] > threshold))

    size, unshared_count = col("size"), col("own")
    early_tokens = F.filter(
        "shared",
        lambda token: similarity.may_link(size, token["place"], token["place"]),
    )
    max_early_frequency = coalesce(array_max(early_tokens["holders"]), lit(1))
    last_non_late_token = try_element_at("tokens", -1 - col("late"))
    return (
        merge_join(sets.select("key", *_ROW, "size"), tokens_by_set, ["key"])
        .withColumn("tokens", col("shared.token"))
        .where(F.size("tokens") >= similarity.witnesses(size))
        .where(similarity.may_link(size, unshared_count, col("least")))
        .withColumn(
            "is_core", similarity.may_link(size, unshared_count, unshared_count)
        )
        .withColumn("crowded", count_frequent_tokens(lit(_CROWD)))
        .withColumn("late", let(_CROWD * max_early_frequency, count_frequent_tokens))
        .withColumn("group", coalesce(last_non_late_token, element_at("tokens", -1)))
        .drop("shared", "own", "least")
    )


def _get_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `id` and `text` of each candidate `key`. Texts are smaller than shingle sets."""
    candidate_texts = join_lookups(
        texts,
        build_aggregate_lookup(candidates.select(*_ROW, "key"), _ROW),
        how="inner",
    )
    return snapshot(candidate_texts.select("key", "id", "text").distinct())


@dataclass(frozen=True)
class _Tiles:
    """Compares each group's probes (`is_visitor`) with its members, one slice pair per tile."""

    texts: DataFrame
    similarity: SimilaritySettings
    slice_shingles: int

    def slices(self, condition: Column) -> Column:
        """Return an aggregate for the number of slices needed by rows matching `condition`."""
        slice_fraction = greatest(
            col("size") / self.slice_shingles, lit(1 / _SLICE_DOCUMENTS)
        )
        return ceil(F.sum(when(condition, least(slice_fraction, lit(1.0)))))

    def links(self, rows: DataFrame) -> DataFrame:
        """Return edges connecting all matches in rows of `group`, `key`, `size`, `is_visitor`."""
        similarity = self.similarity
        return self._dealt(rows).applyInArrow(
            lambda tile: _find_tile_roots(tile, similarity), "node long, root long"
        )

    def pairs(self, rows: DataFrame) -> DataFrame:
        """Return all distinct matching pairs. Takes the same input as `links`."""
        similarity = self.similarity
        schema = "low long, high long, intersection long, union long"
        matches = self._dealt(rows).applyInArrow(
            lambda tile: _pairs(tile, similarity), schema
        )
        return matches.distinct()

    def _dealt(self, rows: DataFrame) -> GroupedData:
        is_probe = col("is_visitor")
        slice_counts = self.slices(is_probe).alias("across"), self.slices(
            ~is_probe
        ).alias("down")
        with_counts = merge_join(
            rows, aggregate_for_join(rows, "group", *slice_counts).dropna(), ["group"]
        )

        def choose_by_role(probe_column: str, member_column: str) -> Column:
            return when(is_probe, col(probe_column)).otherwise(col(member_column))

        salted = (
            merge_join(with_counts, self.texts, ["key"])
            .withColumn("own", salt_bucket("key", choose_by_role("across", "down")))
            .withColumn("other", explode_salts(choose_by_role("down", "across")))
            .withColumns(
                {
                    "x": choose_by_role("own", "other"),
                    "y": choose_by_role("other", "own"),
                }
            )
            .select("group", "x", "y", "is_visitor", "id", "text")
        )
        return by_tile(salted, "group", "x", "y")


def _verify_tile(
    tile: pa.Table, similarity: SimilaritySettings
) -> tuple[np.ndarray, ...]:
    """Return the probe index, member index, intersection size and union size of each match."""
    is_probe = tile["is_visitor"].to_numpy()
    encoded_texts = tile["text"].combine_chunks().dictionary_encode()
    distinct_sets = list(shingle_sets(encoded_texts.dictionary, similarity.width))
    sets = [distinct_sets[i] for i in encoded_texts.indices.to_numpy()]
    sizes = np.array([len(shingles) for shingles in sets])
    probes = np.flatnonzero(is_probe)
    members = np.flatnonzero(~is_probe)
    intersection = intersection_sizes(
        [sets[i] for i in probes], [sets[i] for i in members]
    )
    union = sizes[probes, None] + sizes[members] - intersection
    left, right = np.nonzero(100 * intersection >= similarity.percent * union)
    return probes[left], members[right], intersection[left, right], union[left, right]


def _find_tile_roots(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Map each non-root document to the lowest id in its connected component within the tile."""
    ids = tile["id"].to_numpy()
    roots = lowest_reachable(ids, *_verify_tile(tile, similarity)[:2])
    return pa.table({"node": ids[roots < ids], "root": roots[roots < ids]})


def _pairs(tile: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    ids = tile["id"].to_numpy()
    probes, members, intersection, union = _verify_tile(tile, similarity)
    low, high = np.sort([ids[probes], ids[members]], axis=0)
    matches = pa.table(
        {"low": low, "high": high, "intersection": intersection, "union": union}
    )
    return matches.filter(low < high)


def _with_role(rows: DataFrame, is_probe: bool) -> DataFrame:
    return rows.select("group", "key", "size", lit(is_probe).alias("is_visitor"))


def _with_slice_counts(candidates: DataFrame, tiles: _Tiles) -> DataFrame:
    """Add the number of `slices` in each set's group; null for singleton groups."""
    slice_count = when(count("*") > 1, tiles.slices(lit(True))).alias("slices")
    return merge_join(
        candidates, aggregate_for_join(candidates, "group", slice_count), ["group"]
    )


def _trial_probes(sliced: DataFrame) -> DataFrame:
    """Build the trial pass: each set probes its group's first slice, usually the whole group.

    In a large near-duplicate cluster, documents whose edits affect the group's token end up in
    other groups. The first slice of a multi-slice group also probes those groups, so that the whole
    cluster is connected.
    """
    first_slices = sliced.where(salt_bucket("key", col("slices")) == 0)
    neighbour_groups = F.slice(reverse("tokens"), col("late") + 2, _NEIGHBOURS)
    neighbour_probes = first_slices.where(col("slices") > 1).withColumn(
        "group", explode(neighbour_groups)
    )
    probes = sliced.dropna(subset="slices").union(neighbour_probes)
    return _with_role(probes, True).union(_with_role(first_slices, False))


def _regroup_by_component(sliced: DataFrame, components: DataFrame) -> DataFrame:
    """Move each large component into its own group and add the `is_settled` flag.

    A set is settled if the trial pass compared or connected it with all other members of its group.
    """
    component_sizes = aggregate_for_join(components, "root", count("*").alias("sets"))
    large_components = component_sizes.where(col("sets") >= _LARGE_COMPONENT)
    roots = merge_join(components, large_components, ["root"]).select("node", "root")
    has_root = col("root").isNotNull()
    return merge_join(sliced, roots.toDF("id", "root"), ["id"], "left").select(
        "key",
        "size",
        "tokens",
        "crowded",
        "late",
        "is_core",
        coalesce("root", "group").alias("group"),
        (has_root | (zeroifnull("slices") <= 1)).alias("is_settled"),
    )


def _build_probes(grouped: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each group's members and its probes, the sets that may match one of those members.

    Core and non-core sets form separate groups, and two non-core groups are never compared. For any
    other pair of groups, the one with the lower `standing` is the probe side.

    A set's prefix overlap with any member is bounded by its overlap with the union of the group's
    prefixes. To stop a few frequent tokens from pulling every group into the join, they are skipped
    in the lookup and assumed present everywhere. The required overlap is also reduced by the number
    of tokens that may be late in both the set and a member. A set whose witnesses could all be late
    looks up every token, which ensures it finds the first common one.
    """
    grouped = grouped.withColumn(
        "group", struct(col("group").alias("trial"), "is_core")
    )
    group_stats = aggregate_for_join(
        grouped,
        "group",
        struct(count("*").alias("sets"), F.max("group").alias("group")).alias(
            "standing"
        ),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
        F.max("late").alias("most_late"),
    )
    ranked = snapshot(merge_join(grouped, group_stats, ["group"]))
    postings = ranked.select(
        "*", posexplode(reverse("tokens")).alias("commoner", "token")
    )
    size = col("size")
    late_count = col("late")
    frequency_rank = col("commoner")
    token_group_matrix = postings.groupBy(
        "token", "standing", "smallest", "largest", "most_late"
    ).agg(every(frequency_rank < late_count).alias("is_late"))

    min_overlap = similarity.witnesses(size)
    assumed_overlap = when(late_count < min_overlap, floor(min_overlap / 2)).otherwise(
        0
    )
    can_match_late = (late_count <= frequency_rank) & (frequency_rank < col("crowded"))
    late_flags = when(can_match_late, lit([False, True])).otherwise(lit([False]))
    probe_rank = col("own")
    group_rank = col("standing")
    probe_tokens = (
        postings.where(frequency_rank >= assumed_overlap)
        .withColumn("is_late", explode(late_flags))
        .select(
            "key",
            "size",
            "late",
            "is_settled",
            group_rank.alias("own"),
            "token",
            "is_late",
        )
    )
    probes = (
        merge_join(probe_tokens, snapshot(token_group_matrix), ["token", "is_late"])
        .where(
            (probe_rank <= group_rank)
            & (col("own.group.is_core") | col("standing.group.is_core"))
        )
        .where(
            (col("own.group.trial") != col("standing.group.trial")) | ~col("is_settled")
        )
        .where(100 * size >= similarity.percent * col("smallest"))
        .where(100 * col("largest") >= similarity.percent * size)
        .withColumn(
            "needed",
            min_overlap - assumed_overlap - least(late_count, col("most_late")),
        )
        .groupBy("standing.group", "key", "size", "needed")
        .count()
        .where(col("count") >= col("needed"))
    )
    return _with_role(probes, True).union(_with_role(grouped, False))
