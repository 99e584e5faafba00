import random
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    reference_components,
    random_words,
    with_clashing_columns,
    words_of,
)
from tests.support.compare import sorted_values
from tripframe.llm import jaccard_join
from tripframe.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = words_of(text)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def linked_pairs(shingle_sets: dict[int, frozenset], percent: int) -> list[tuple]:
    pairs = []
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection = len(shingle_sets[left_id] & shingle_sets[right_id])
        union = len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection
        if intersection and 100 * intersection >= percent * union:
            pairs.append((left_id, right_id, intersection, union))
    return pairs


def brute_force_components(
    texts: dict[int, str | None], similarity: SimilaritySettings
) -> list[tuple]:
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in texts.items()}
    edges = [pair[:2] for pair in linked_pairs(sets, similarity.percent)]
    return sorted(
        (doc_id, len(sets[doc_id]), root)
        for doc_id, root in reference_components(sets, edges).items()
    )


def near_duplicate_texts() -> list[str | None]:
    """Generate synthetic texts with shared boilerplate and edits that cross the similarity threshold."""
    rng = random.Random(3)
    boilerplate = random_words(999, 60)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one ",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a a a a a a a",
        "a",
    ]
    for seed in range(40):
        words = random_words(seed, rng.choice([6, 12, 25, 60, 150, 400]))
        for _ in range(6):
            texts.append(" ".join(words))
            edit_pos = rng.randrange(len(words))
            inserted = random_words(
                rng.getrandbits(40), rng.randint(0, 1 + len(words) // 18)
            )
            words = words[:edit_pos] + inserted + words[edit_pos + rng.randint(0, 1) :]
    texts += [
        " ".join(boilerplate + random_words(100 + seed, seed % 20))
        for seed in range(80)
    ]
    texts += [
        " ".join(random_words(500, 400)[start : start + 100])
        for start in range(0, 160, 4)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "slice_shingles"),
    [(SimilaritySettings(3, 90), 500_000), (SimilaritySettings(5, 80), 400)],
)
def test_components_match_brute_force(spark, similarity, slice_shingles):
    texts = near_duplicate_texts()
    docs = with_clashing_columns(documents(spark, texts))
    actual = jaccard_components(
        docs, similarity, slice_shingles=slice_shingles
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(
        dict(enumerate(texts)), similarity
    )


def test_pairs_and_members_match_brute_force(spark):
    texts = near_duplicate_texts()
    sets = [shingles(text, 5) for text in texts]
    members = [
        (i, len(shingle_set), sets.index(shingle_set) if shingle_set else i)
        for i, shingle_set in enumerate(sets)
    ]
    expected = linked_pairs(
        {canonical_id: sets[canonical_id] for _, _, canonical_id in members}, 80
    )

    paired_id = expected[0][0]
    edge_cases = spark.createDataFrame(
        [(doc_id, texts[paired_id], None) for doc_id in (None, paired_id)],
        DOCUMENT_SCHEMA,
    )
    docs = with_clashing_columns(documents(spark, texts).union(edge_cases))
    result = jaccard_pairs(docs, slice_shingles=400)
    assert sorted_values(result.pairs) == expected
    null_id_member = (None, len(sets[paired_id]), None)
    assert sorted_values(result.members) == [
        null_id_member,
        *sorted([*members, members[paired_id]]),
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark, tight_limits):
    words = random_words(1, 102)
    long_doc = random_words(2, 60_000)
    texts = [
        words,
        words[:92],
        words[11:],
        long_doc,
        [*long_doc, "end"],
        long_doc[:30_000] + random_words(3, 30_000),
    ]
    actual = jaccard_components(
        documents(spark, map(" ".join, texts)), SimilaritySettings(3, 90)
    )
    assert [row.component_id for row in actual.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        3,
        5,
    ]


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Record the number of input rows for each call to `by_tile`."""
    by_tile, counts = jaccard_join.by_tile, []

    def by_tile_spy(df, *args):
        counts.append(df.count())
        return by_tile(df, *args)

    monkeypatch.setattr(jaccard_join, "by_tile", by_tile_spy)
    return counts


def test_templated_texts_below_threshold_scale_linearly(spark, dealt):
    # Synthetic data: any two templated texts are 85% similar, and one extra text is most of the template.
    template = random_words(0, 184)
    for count, extra_texts in [
        (1000, []),
        (1000, [template[:170]]),
        (2000, [template[:170]]),
    ]:
        dealt.clear()
        texts = [
            template + random_words(1 + seed, 16) for seed in range(count)
        ] + extra_texts
        docs = documents(spark, map(" ".join, texts))
        actual = jaccard_components(
            docs, SimilaritySettings(3, 90), slice_shingles=10_000
        )
        assert sorted_values(actual, "component_id") == list(range(len(texts)))
        # An all-pairs comparison in slices of 50 would replicate each text count / 25 times.
        assert sum(dealt) <= 5 * count * len(extra_texts)


def test_templated_texts_with_one_near_duplicate_each_scale_linearly(spark, dealt):
    # Synthetic data: each text shares its non-template words with a near-duplicate that is one word longer.
    template = random_words(0, 184)
    texts = [template + random_words(1 + i // 2, 17)[: 16 + i % 2] for i in range(2000)]
    docs = documents(spark, map(" ".join, [*texts, template[:170]]))
    actual = jaccard_components(docs, SimilaritySettings(3, 90), slice_shingles=10_000)
    assert sorted_values(actual, "component_id") == [i - i % 2 for i in range(2001)]
    assert sum(dealt) <= 5 * len(texts)


def test_near_duplicates_edited_at_any_position_scale_linearly(spark, dealt):
    # Synthetic data: whichever shingle is the grouping key, 5% of the near-duplicates lack it.
    words = random_words(0, 100)
    texts = [
        [*words[: i % 100], f"edit{i}", *words[i % 100 + 1 :]] for i in range(2000)
    ]
    actual = jaccard_components(
        documents(spark, map(" ".join, texts)), slice_shingles=2000
    )
    assert sorted_values(actual, "component_id") == [0] * len(texts)
    assert sum(dealt) <= 4 * len(texts)


@pytest.mark.parametrize("crowd", [1, 16])
def test_late_tokens_do_not_cause_missed_pairs(spark, monkeypatch, crowd):
    # Synthetic data: two templates with suffixes of varying length, each shared by two or three texts.
    rng, texts = random.Random(5), near_duplicate_texts()
    for seed in range(100):
        template, suffix = random_words(seed % 2, 70)[rng.randrange(4) :], random_words(
            2000 + seed, seed % 15
        )
        texts += [
            " ".join(template + suffix + random_words(i, i % 3))
            for i in range(2 + seed % 2)
        ]
    canonical_ids = {
        shingles(text, 5): i for i, text in reversed(list(enumerate(texts)))
    }
    monkeypatch.setattr(jaccard_join, "_CROWD", crowd)
    expected = linked_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in canonical_ids.items()}, 80
    )
    assert sorted_values(jaccard_pairs(documents(spark, texts)).pairs) == expected


def test_deduplication_keeps_one_row_per_component(spark):
    text = " ".join(random_words(1, 50))
    other_text = " ".join(random_words(2, 50))
    rows = [
        (7, text, "b"),
        (3, f"{text} more", "a"),
        (3, f"{text} more", "a"),
        (4, other_text, None),
        (None, other_text, None),
        (5, None, "c"),
        (6, None, "c"),
    ]
    docs = with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row[:3] for row in deduplicated.collect()), key=str) == sorted(
        rows[2:], key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert [df.collect() for df in jaccard_pairs(documents(spark, []))] == [[], []]
