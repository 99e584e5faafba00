"""Compute language-independent surface statistics of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripframe.llm.batches import slices_by_bytes, segment_sums, split_words

# Each pattern defines one statistic: the fraction of a text's words that match it.
_WORD_SHAPE_PATTERNS = {
    "plain_words": r"^\p{L}[\p{L}\p{M}]*[.,]?$",
    "letterless_words": r"^\P{L}*$",
    "shouted_words": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "capitalised_words": r"^\p{Lu}",
    "words_with_digits": r"[0-9]",
    "words_with_symbols": r"[#$%&*+<=>@\\^_`{|}~]",
    "sentence_ends": r"\.$",
    "commas": r"[,;:]$",
    "exclamations": r"[!?]$",
}
STATISTIC_NAMES = (
    "words",
    "mean_word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    *_WORD_SHAPE_PATTERNS,
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_word_pairs",
    "commonest_word_pair",
    "words_per_line",
    "distinct_lines",
    "commonest_line",
    "finished_lines",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTIC_NAMES` values per full text, all zeros if null or blank."""
    batches = [
        _compute_batch_statistics(texts[batch_slice].fill_null(""))
        for batch_slice in slices_by_bytes(texts)
    ]
    return np.concatenate([np.empty((0, len(STATISTIC_NAMES)), np.float32), *batches])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    vocabulary, word_ids, offsets = split_words(texts)
    word_counts = np.diff(offsets)

    def mean_per_text(vocabulary_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocabulary_values[word_ids], offsets) / np.maximum(
            word_counts, 1
        )

    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.float64)
    mean_length = mean_per_text(lengths)
    columns = [
        word_counts,
        mean_length,
        np.sqrt(np.maximum(mean_per_text(lengths**2) - mean_length**2, 0)),
        mean_per_text(lengths <= 3),
        mean_per_text(lengths >= 15),
        *[
            mean_per_text(
                pc.match_substring_regex(vocabulary, pattern).to_numpy(
                    zero_copy_only=False
                )
            )
            for pattern in _WORD_SHAPE_PATTERNS.values()
        ],
    ]
    repetition_and_line_stats = [
        _repetition_statistics(ids.astype(np.int64), len(vocabulary))
        + _line_statistics(text.as_py(), len(ids))
        for text, ids in zip(texts, np.split(word_ids, offsets[1:-1]))
    ]
    return np.column_stack([*columns, np.array(repetition_and_line_stats)]).astype(
        np.float32
    )


def _diversity_ratios(values: np.ndarray) -> tuple[float, float]:
    """Return the fraction of distinct values and the fraction that repeat the most frequent one."""
    if not len(values):
        return 0.0, 0.0
    counts = np.unique(values, return_counts=True)[1]
    return len(counts) / len(values), (counts.max() - 1) / len(values)


def _repetition_statistics(
    word_ids: np.ndarray, vocabulary_size: int
) -> tuple[float, ...]:
    adjacent_repeat_ratio = np.count_nonzero(word_ids[1:] == word_ids[:-1]) / max(
        len(word_ids), 1
    )
    return (
        *_diversity_ratios(word_ids),
        adjacent_repeat_ratio,
        *_diversity_ratios(word_ids[:-1] * vocabulary_size + word_ids[1:]),
    )


def _line_statistics(text: str, n_words: int) -> tuple[float, ...]:
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    line_ids = {line: index for index, line in enumerate(lines)}
    n_punctuated = sum(line[-1] in '.!?"' for line in lines)
    n_lines = max(len(lines), 1)
    return (
        n_words / n_lines,
        *_diversity_ratios(np.array([line_ids[line] for line in lines])),
        n_punctuated / n_lines,
    )
