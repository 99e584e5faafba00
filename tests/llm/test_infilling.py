"""Test infilling against a pure-Python reference implementation. All texts are synthetic."""

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    edge_case_texts,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support.compare import explain_plan, values
from tripframe.llm import infilling
from tripframe.llm.boundary_sets import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from tripframe.llm.infilling import Infilling, Sentinels, fill_in_middle, restore_text

PATTERNS = {
    infilling.lines: r"[^\n]*\n|[^\n]+",
    infilling.words: r"[^\x00-\x20]+[\x00-\x20]*|[\x00-\x20]+",
    infilling.characters: r"(?s).",
}
ADDED_COLUMNS = ["n_units", "form", "prefix_chars", "middle_chars", "output"]


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(0)
    container_size = 2**16
    run_mask = rng.random(container_size // 64).repeat(64) < 0.5
    masks = [rng.random(container_size) < density for density in (0.01, 0, 0.5, 1)]
    is_member = np.concatenate([*masks, run_mask, rng.random(30_001) < 0.4])
    boundaries = BoundarySet(is_member)
    members = np.flatnonzero(is_member)
    expected_types = (
        [ArrayContainer] * 2
        + [BitmapContainer]
        + [RunContainer] * 2
        + [BitmapContainer]
    )
    assert list(map(type, boundaries.containers)) == expected_types
    ranks = rng.permutation(len(members))
    offsets = rng.permutation(len(is_member) + 1)
    assert (boundaries.select(ranks) == members[ranks]).all()
    assert (boundaries.rank(offsets) == members.searchsorted(offsets)).all()


def reference_infill(doc_id, text, settings):
    text, (p, s, m) = text or "", settings.sentinels
    units = re.findall(PATTERNS[settings.unit], text)
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    *cut_hashes, sample_hash, form_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or p in text
        or s in text
        or m in text
        or sample_hash % 100 >= settings.percent
    ):
        return len(units), "plain", None, None, text
    low, high = sorted(cut_hash % (len(units) + 1) for cut_hash in cut_hashes)
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if form_hash % 100 < settings.spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            s + suffix + p + prefix + m + middle,
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        p + prefix + s + suffix + m + middle,
    )


@pytest.mark.parametrize(
    "settings",
    [
        Infilling(seed=7),
        Infilling(infilling.words, percent=60, spm_percent=20),
        Infilling(
            infilling.characters, sentinels=Sentinels("<|pre|>", "<|suf|>", "«mid»")
        ),
    ],
    ids=lambda settings: settings.unit.__name__,
)
def test_infilling_matches_reference_and_round_trips(spark, settings):
    texts = [None, "", "\n", "a\n\nb", "a<S>\nb", "<\nP>\n<M", *edge_case_texts(500)]
    texts += [
        "\n" * 200_000,
        "\n".join(random_words(0, 400_000)),
        "é" * 70_000,
        "x" * 65_535 + "\n",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a\nb\nc"), (-5, "a\r\nb c\n")]
    docs = spark.createDataFrame([(*row, None) for row in rows], DOCUMENT_SCHEMA)
    restored = restore_text(col("output"), col("form"), settings.sentinels)
    actual = values(fill_in_middle(docs, settings), *ADDED_COLUMNS, restored)
    expected = [
        (*reference_infill(doc_id, text, settings), text or "") for doc_id, text in rows
    ]
    assert {row[1] for row in expected} == {"plain", "psm", "spm"}
    assert [
        doc_id for (doc_id, _), got, want in zip(rows, actual, expected) if got != want
    ] == []
    assert len(actual) == len(rows)


def test_preserves_input_columns_and_does_not_shuffle(spark):
    docs = with_clashing_columns(documents(spark, ["a\nb"]))
    docs = docs.selectExpr("*", "1 AS cuts", "2 AS prefix", "3 AS Form")
    filled = fill_in_middle(docs)
    assert filled.columns == [*docs.columns[:-1], *ADDED_COLUMNS]
    assert values(filled, "digest", "cuts", "prefix", "n_units") == [("extra", 1, 2, 2)]
    assert (
        "Exchange" not in explain_plan(filled)
        and explain_plan(filled).count("cuts(") == 1
    )
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("", "a", "b")]
)
def test_rejects_sentinels_that_can_overlap(marks):
    with pytest.raises(ValueError, match="ambiguous"):
        Infilling(sentinels=Sentinels(*marks))
