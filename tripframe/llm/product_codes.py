"""Locality-sensitive filtering with spherical caps from random product codes.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching" (2016).
A filter is a direction, and a vector passes it if their cosine similarity exceeds the cap
threshold. Each direction concatenates one codeword per block, so the millions of filters are never
enumerated. The few that a vector passes are list-decoded from its per-block scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil, log
from typing import NamedTuple

import numpy as np

# (blocks, filters passed per vector per code), ordered from least to most selective. Filter ids
# are 64-bit, which is enough for the code index and six codewords.
_BLOCK_FILTER_CANDIDATES = [
    (3, 4),
    (3, 1.5),
    (4, 1.5),
    (4, 1.1),
    (5, 1.1),
    (6, 1.1),
    (6, 1.02),
]
# Decoding one vector with one code costs about as much as joining this many filters.
_DECODING_COST = 3
_CAP_STEP = 0.005
_TRIAL_CODES, _TRIAL_VECTORS = 4, 512


@dataclass(frozen=True)
class ProductCodes:
    """Parameters for `count` independent codes, each with `codewords ** blocks` directions.

    With the defaults, two vectors with cosine similarity 0.98 collide in a given code about 40% of
    the time. The false negative rate across all codes is about 1 in 5,000, and far lower for closer
    pairs. More blocks are more selective but need more codes. Use `fit_codes` to tune for a table.
    """

    count: int = 16
    blocks: int = 3
    block_width: int = 22
    codewords: int = 512
    cap: float = 0.61
    seed: int = 0

    def collision_rate(
        self, cosine: float, dimensions: int, num_pairs: int = 2000
    ) -> float:
        """Estimate the probability that two vectors with this cosine similarity share a filter."""
        samples = np.random.default_rng(self.seed).normal(
            size=(num_pairs, dimensions, 2)
        )
        base, orthogonal = np.linalg.qr(samples).Q.transpose(2, 0, 1)
        decoder = ProductCodeDecoder(self, dimensions)
        left_filters, right_filters = (
            set(zip(*(column.tolist() for column in decoder.filters(vectors))))
            for vectors in (base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal)
        )
        return len({row for row, _ in left_filters & right_filters}) / num_pairs


class ProductCodeDecoder:
    """List decoder for vectors of a fixed dimension, seeded so every task builds the same codes."""

    def __init__(self, codes: ProductCodes, dimensions: int):
        rng = np.random.default_rng([codes.seed, dimensions])
        width = codes.blocks * codes.block_width
        shape = codes.count, max(dimensions, width), min(dimensions, width)
        rotations = np.linalg.qr(rng.normal(size=shape)).Q.astype(np.float32)
        codebooks = rng.normal(
            size=(codes.count, codes.blocks, codes.block_width, codes.codewords)
        )
        codebooks /= np.linalg.norm(codebooks, axis=2, keepdims=True) * np.sqrt(
            codes.blocks
        )
        self.codes = codes
        self.rotations = (
            rotations if dimensions >= width else rotations.transpose(0, 2, 1)
        )
        self.books = codebooks.astype(np.float32)

    def filters(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for every filter each vector passes, sorted by row."""
        vectors = vectors.astype(np.float32)
        decoded = [
            self._list_decode(vectors, code_index)
            for code_index in range(self.codes.count)
        ]
        rows, filter_ids = map(np.concatenate, zip(*decoded))
        order = rows.argsort(kind="stable")
        return rows[order], filter_ids[order]

    def _list_decode(
        self, vectors: np.ndarray, code_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters of one code that each vector passes, or the nearest if there are none.

        A codeword prefix is pruned once the best codewords of the remaining blocks can no longer
        reach the cap threshold, so the cost is proportional to the output size.
        """
        rotated = vectors @ self.rotations[code_index]
        rotated /= np.maximum(np.linalg.norm(rotated, axis=1, keepdims=True), 1e-30)
        subvectors = rotated.reshape(len(vectors), self.codes.blocks, -1).transpose(
            1, 0, 2
        )
        scores = subvectors @ self.books[code_index]
        max_scores = scores.max(axis=2)
        rows = np.arange(len(vectors))
        filter_ids = np.full(len(vectors), code_index)
        slack = np.maximum(max_scores.sum(axis=0) - self.codes.cap, 0)
        for score_gaps in max_scores[:, :, None] - scores:
            feasible = np.flatnonzero(score_gaps[rows] <= slack[:, None])
            prefix, codeword = np.divmod(feasible, self.codes.codewords)
            rows = rows[prefix]
            filter_ids = filter_ids[prefix] * self.codes.codewords + codeword
            slack = slack[prefix] - score_gaps[rows, codeword]
        return rows, filter_ids


class VectorSample(NamedTuple):
    """Distinct vectors of the same dimension and their integer-encoded labels."""

    vectors: np.ndarray
    labels: np.ndarray

    def pairs(self) -> int:
        """Count the pairs of vectors that share a label."""
        group_sizes = np.unique_counts(self.labels).counts
        return int(group_sizes @ (group_sizes - 1)) // 2

    def vain_meetings(self, codes: ProductCodes, min_cosine: float) -> int:
        """Count false positives: filter collisions of same-label pairs below `min_cosine`."""
        normalized = self.vectors / np.linalg.norm(self.vectors, axis=1, keepdims=True)
        rows, filter_ids = ProductCodeDecoder(codes, normalized.shape[1]).filters(
            normalized
        )
        order = np.lexsort([filter_ids, self.labels[rows]])
        rows, filter_ids = rows[order], filter_ids[order]
        splits = (
            np.flatnonzero(
                (np.diff(filter_ids) != 0) | (np.diff(self.labels[rows]) != 0)
            )
            + 1
        )
        buckets = (
            normalized[members]
            for members in np.split(rows, splits)
            if len(members) > 1
        )
        return sum(
            np.count_nonzero(np.triu(bucket @ bucket.T < min_cosine, 1))
            for bucket in buckets
        )


def fit_codes(
    samples: Sequence[VectorSample],
    sample_fraction: float,
    min_cosine: float,
    miss_rate: float = 2e-4,
) -> ProductCodes:
    """Select the lowest-cost codes for a table, given a random `sample_fraction` of its vectors.

    Each candidate block count and cap gets enough codes to keep the false negative rate at
    `min_cosine` within `miss_rate`. The cost covers decoding, filters passed and false positive
    collisions. False positives grow quadratically with table size, so large or clustered tables get
    a larger number of more selective codes.
    """
    best_codes = ProductCodes()
    best_cost = float("inf")
    # Generating a pair at an arbitrary angle requires at least two dimensions.
    dimensions = max([2, *(sample.vectors.shape[1] for sample in samples)])
    num_vectors = sum(len(sample.vectors) for sample in samples)
    num_pairs = sum(sample.pairs() for sample in samples)
    for blocks, filters_per_vector in _BLOCK_FILTER_CANDIDATES:
        single_code = _calibrate_cap(
            ProductCodes(count=1, blocks=blocks), dimensions, filters_per_vector
        )
        recall = min(max(single_code.collision_rate(min_cosine, dimensions), 0.01), 0.9)
        num_codes = ceil(log(miss_rate) / log(1 - recall))

        trial_codes = replace(single_code, count=_TRIAL_CODES)
        observed_collisions = (
            sum(sample.vain_meetings(trial_codes, min_cosine) for sample in samples)
            / _TRIAL_CODES
        )
        # Unrelated vectors also collide by chance, but too rarely to show up in a sample.
        random_collisions = (
            num_pairs * filters_per_vector**2 / single_code.codewords**blocks
        )
        false_positive_cost = (
            num_codes * max(observed_collisions, random_collisions) / sample_fraction**2
        )
        linear_cost = (
            num_codes
            * (_DECODING_COST + filters_per_vector)
            * num_vectors
            / sample_fraction
        )
        if linear_cost + false_positive_cost < best_cost:
            best_codes = replace(single_code, count=num_codes)
            best_cost = linear_cost + false_positive_cost
        if false_positive_cost <= linear_cost / 4:
            break
    return best_codes


def _calibrate_cap(
    code: ProductCodes, dimensions: int, max_filters: float
) -> ProductCodes:
    """Raise a code's cap until random vectors pass at most `max_filters` filters on average."""
    vectors = np.random.default_rng(code.seed).normal(size=(_TRIAL_VECTORS, dimensions))
    while len(
        ProductCodeDecoder(code, dimensions).filters(vectors)[0]
    ) > max_filters * len(vectors):
        code = replace(code, cap=code.cap + _CAP_STEP)
    return code
