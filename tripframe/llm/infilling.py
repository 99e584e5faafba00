"""Apply the fill-in-the-middle (FIM) transformation to training texts for left-to-right models.

The formats follow Bavarian et al., "Efficient training of language models to fill in the middle"
(2022). Each task indexes the unit start offsets of a batch of texts in one `BoundarySet`. Rank
queries give each text's unit count, and select queries give its two split offsets. Only those three
numbers are returned from Python; Spark does the splitting and concatenation. No shuffle or
broadcast is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    length,
    lit,
    octet_length,
    sha2,
    substring,
    substring_index,
    when,
)

from tripframe.llm.batches import slices_by_bytes, limit_batch_bytes, text_bytes
from tripframe.llm.boundary_sets import BoundarySet
from tripframe.llm.rows import unwrap_rows, wrap_rows

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Takes the UTF-8 bytes before and at each offset and returns a mask of where units start.
UnitSplitter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def lines(before: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Mark a boundary after each line feed."""
    return before == ord("\n")


def words(before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mark a boundary after each run of spaces and control characters."""
    return (before <= ord(" ")) & (at > ord(" "))


def characters(_: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mark a boundary at the start of each code point."""
    return at & 0xC0 != 0x80


class Sentinels(NamedTuple):
    """Sentinel tokens that precede the prefix, suffix and middle segments."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class Infilling:
    """FIM settings: split `percent` of texts at unit boundaries, `spm_percent` of them as "spm"."""

    unit: UnitSplitter = lines
    percent: int = 100
    spm_percent: int = 50
    sentinels: Sentinels = Sentinels()
    seed: int = 0

    def __post_init__(self) -> None:
        for (i, sentinel), (j, other) in product(enumerate(self.sentinels), repeat=2):
            tails = [sentinel[start:] for start in range(i == j, len(sentinel))]
            if not sentinel or any(
                tail.startswith(other) or other.startswith(tail) for tail in tails
            ):
                raise ValueError(
                    "sentinels that can overlap would make an output ambiguous"
                )


def fill_in_middle(
    documents: DataFrame,
    settings: Infilling = Infilling(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add the FIM columns `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    Both split points are sampled from 0 to `n_units`, so any segment may be empty. The "psm" format
    emits prefix, suffix and middle, each preceded by its sentinel; "spm" swaps the first two. Texts
    that are null, empty, not sampled or contain a sentinel are "plain": they pass through unchanged
    (null becomes "") with null segment lengths. Long texts are not truncated or chunked.

    All random values derive from the SHA-256 of "seed:id", so results are deterministic across task
    retries and duplicate rows. A null id is treated as an empty string. Existing columns with the
    same names are overwritten.
    """

    @arrow_udf("n_units long, first int, second int")
    def split_offsets_udf(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        draws = np.array([first_draw.to_numpy(), second_draw.to_numpy()])
        results = [
            _compute_split_offsets(texts[chunk], draws[:, chunk], settings.unit)
            for chunk in slices_by_bytes(texts)
        ]
        return pa.concat_arrays(results)

    limit_batch_bytes(documents.sparkSession)
    key = concat_ws("", lit(f"{settings.seed}:"), col(id_column).cast("string"))
    rows = wrap_rows(
        documents, text=coalesce(col(text_column), lit("")), digest=sha2(key, 256)
    )
    first_draw, second_draw, sample_draw, form_draw = (
        conv(substring("digest", 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    )

    text = col("text")
    first_offset = col("cuts.first")
    second_offset = col("cuts.second")
    has_sentinel = reduce(or_, map(text.contains, settings.sentinels))
    is_plain = (text == "") | (sample_draw % 100 >= settings.percent) | has_sentinel
    form = (
        when(is_plain, PLAIN)
        .when(form_draw % 100 < settings.spm_percent, SPM)
        .otherwise(PSM)
    )
    offsets = [lit(0), first_offset, second_offset, octet_length(text)]
    segments = {
        name: text.cast("binary").substr(start + 1, end - start).cast("string")
        for name, start, end in zip(
            ("prefix", "middle", "suffix"), offsets, offsets[1:]
        )
    }
    split_df = rows.withColumn(
        "cuts", split_offsets_udf(text, first_draw, second_draw)
    ).withColumns(segments | {"form": form})

    def concat_segments(*names: str) -> Column:
        sentinels = settings.sentinels._asdict()
        return concat(
            *[part for name in names for part in (lit(sentinels[name]), name)]
        )

    is_split = col("form") != PLAIN
    output_columns = {
        "n_units": col("cuts.n_units"),
        "form": col("form"),
        "prefix_chars": when(is_split, length("prefix").cast("long")),
        "middle_chars": when(is_split, length("middle").cast("long")),
        "output": when(
            col("form") == PSM, concat_segments("prefix", "suffix", "middle")
        )
        .when(col("form") == SPM, concat_segments("suffix", "prefix", "middle"))
        .otherwise(text),
    }
    return unwrap_rows(split_df.withColumns(output_columns), *output_columns)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a `fill_in_middle` output."""

    def substring_before(text: Column, sentinel: str) -> Column:
        return substring_index(text, sentinel, 1)

    def substring_after(text: Column, sentinel: str) -> Column:
        return substring_index(text, sentinel, -1)

    context = substring_before(output, sentinels.middle)
    prefix = substring_before(
        substring_after(context, sentinels.prefix), sentinels.suffix
    )
    suffix = substring_before(
        substring_after(context, sentinels.suffix), sentinels.prefix
    )
    restored = concat(prefix, substring_after(output, sentinels.middle), suffix)
    return when(form == PLAIN, output).otherwise(restored)


def _compute_split_offsets(
    texts: pa.Array, draws: np.ndarray, splitter: UnitSplitter
) -> pa.StructArray:
    """Return each text's unit count and the byte offsets of its two sampled split points."""
    data, text_offsets = text_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = splitter(data[:-1], data[1:])
    is_boundary[text_offsets] = True
    boundaries = BoundarySet(is_boundary)

    ranks = boundaries.rank(text_offsets)
    unit_counts = np.diff(ranks)
    split_ranks = ranks[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
    split_offsets = (
        boundaries.select(split_ranks.ravel()).reshape(2, -1) - text_offsets[:-1]
    )
    columns = [unit_counts, *split_offsets.astype(np.int32)]
    return pa.StructArray.from_arrays(columns, ["n_units", "first", "second"])
