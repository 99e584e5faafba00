"""Shared test data and reference implementations for the corpus tests. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds produce almost no words in common."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def edge_case_texts(count: int) -> list[str]:
    """Generate short texts of tokenizer edge cases: whitespace, punctuation and rare characters."""
    fragments = [*"   \n\t\r\x00\x1c\x85\xa0\u2003\u2029\u3000\ufeff\ufffd.'7éàя語😀"]
    fragments += [
        "a",
        " the",
        "'s",
        "'ll",
        "The",
        "123",
        "ing",
        ");",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0 and a single source."""
    return spark.createDataFrame(
        [(i, text, "web") for i, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operators' internal or output columns, or need quoting."""
    names = (
        "row id key size digest spans pool draw lane fingerprint group count host template score"
        " Repeats component_id sequence_id part order vector a.b"
    ).split()
    existing = {name.lower() for name in df.columns}
    extra_exprs = [
        f"'extra' AS `{name}`"
        for name in [*names, "c d"]
        if name.lower() not in existing
    ]
    return df.selectExpr("*", *extra_exprs)


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the lowest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
