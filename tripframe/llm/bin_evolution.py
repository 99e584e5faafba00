"""One island of a grouping genetic algorithm for bin packing.

Follows Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). A packing maps
each item to a bin id, and its genes are whole bins. Crossover copies some well-filled bins from one
parent, removes the other parent's bins that contain the same items, and reinserts the displaced
items by best fit.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

_INJECTED_BINS = 3
_DISSOLVED_BINS = 2
_SWAP_ATTEMPTS = 48
# Standard deviation of the random factor on item lengths when sorting all but one initial packing.
_ORDER_NOISE = 0.1
_NO_BIN = -1


def best_fit(
    lengths: Iterable[int], free_space: np.ndarray, capacity: int
) -> list[int]:
    """Assign each item to the bin with the tightest fit, opening new bins as needed."""
    bins_by_space = defaultdict(list)
    num_bins = len(free_space)
    lengths = list(lengths)
    usable_bins = np.flatnonzero(free_space >= min(lengths, default=capacity))
    # Bit r is set while some bin has exactly r free space, so the tightest fit is the lowest set
    # bit at or above the item's length.
    space_mask = 0
    for bin_id, space in zip(usable_bins.tolist(), free_space[usable_bins].tolist()):
        bins_by_space[space].append(bin_id)
        space_mask |= 1 << space
    assignments = []
    for length in lengths:
        if fit_mask := space_mask >> length:
            space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[space].pop()
            if not bins_by_space[space]:
                space_mask ^= 1 << space
        else:
            space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_space[space - length].append(bin_id)
        space_mask |= 1 << (space - length)
        assignments.append(bin_id)
    return assignments


class Island:
    """Evolves packings of a fixed set of items. Deterministic for the same items and seed."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int32)
        self.capacity = capacity
        self.random = np.random.default_rng(seed)
        volume_bound = -(-int(lengths.sum()) // capacity)
        self.fewest_bins = max(volume_bound, np.count_nonzero(2 * lengths > capacity))

    def first_packing(self, is_plain: bool) -> np.ndarray:
        """Build an initial packing by best-fit decreasing, perturbing the order unless `is_plain`."""
        noise = self.random.normal(
            1, 0 if is_plain else _ORDER_NOISE, len(self.lengths)
        )
        order = np.argsort(-self.lengths * noise, kind="stable")
        packing = np.empty(len(order), np.int32)
        packing[order] = best_fit(
            self.lengths[order].tolist(), np.empty(0), self.capacity
        )
        return packing

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours a nearly empty bin."""
        fill_ratios = np.bincount(packing, self.lengths) / self.capacity
        return len(fill_ratios) - float(fill_ratios @ fill_ratios) / len(fill_ratios)

    def evolve(
        self, packings: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to `children` offspring and return the best `size` packings, best first.

        Stops early once the best packing reaches the lower bound on the number of bins.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(children):
            population = dict(sorted(population.items())[:size])
            ranked = list(population.values())
            if ranked[0].max() < self.fewest_bins:
                break
            parent = ranked[self.random.integers(len(ranked), size=3).min()]
            child = self._child(parent, donor=ranked[self.random.integers(len(ranked))])
            population[self.cost(child)] = child
        return [packing for _, packing in sorted(population.items())[:size]]

    def _rooms(self, packing: np.ndarray) -> np.ndarray:
        used_space = np.bincount(packing + 1, self.lengths)[1:]
        return self.capacity - used_space.astype(np.int32)

    def _child(self, parent: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject donor bins that are fuller than the parent's, and repack a few underfilled bins."""
        parent_space = self._rooms(parent)
        donor_space = self._rooms(donor)
        gains = (
            np.bincount(donor, parent_space[parent]) / np.bincount(donor) - donor_space
        )
        is_injected = self._some_highest(gains, _INJECTED_BINS)[donor]
        is_removed = self._some_highest(parent_space, _DISSOLVED_BINS)
        is_removed[parent[is_injected]] = True
        child = np.where(is_removed[parent], _NO_BIN, parent)
        child[is_injected] = len(parent_space) + donor[is_injected]
        return self._refit(self._renumbered(child))

    def _some_highest(self, scores: np.ndarray, count: int) -> np.ndarray:
        """Return a random mask of up to `count` positive scores, biased towards higher ones."""
        noisy_scores = scores * self.random.random(len(scores))
        count = min(self.random.integers(1, count + 1), len(scores))
        return (noisy_scores >= np.partition(noisy_scores, -count)[-count]) & (
            noisy_scores > 0
        )

    def _refit(self, packing: np.ndarray) -> np.ndarray:
        """Assign the unassigned items to bins.

        Before best fit, an item that fits in no bin is swapped with a shorter one whose bin has
        space for the difference. This fills the bin better and leaves an easier item to place.
        """
        lengths = self.lengths
        free_space = self._rooms(packing)
        # Unassigned items have bin id -1, so they index the appended 0.
        slot_sizes = lengths + np.append(free_space, np.int32(0))[packing]
        displaced = np.flatnonzero(packing == _NO_BIN)
        num_swaps = 0
        for index in self.random.permutation(len(displaced)):
            while num_swaps < _SWAP_ATTEMPTS and lengths[
                item := displaced[index]
            ] > free_space.max(initial=0):
                candidates = np.flatnonzero(
                    (slot_sizes >= lengths[item]) & (lengths < lengths[item])
                )
                if not len(candidates):
                    break
                evicted = candidates[lengths[candidates].argmin()]
                bin_id = packing[evicted]
                gain = lengths[item] - lengths[evicted]
                packing[item], packing[evicted] = bin_id, _NO_BIN
                free_space[bin_id] -= gain
                bin_items = np.flatnonzero(packing == bin_id)
                slot_sizes[bin_items], slot_sizes[evicted] = (
                    lengths[bin_items] + free_space[bin_id],
                    lengths[evicted],
                )
                displaced[index], num_swaps = evicted, num_swaps + 1
        displaced = displaced[np.argsort(-lengths[displaced], kind="stable")]
        packing[displaced] = best_fit(
            lengths[displaced].tolist(), free_space, self.capacity
        )
        return packing

    @staticmethod
    def _renumbered(packing: np.ndarray) -> np.ndarray:
        """Renumber the bins so that their ids are contiguous."""
        is_used = np.bincount(packing + 1)[1:] > 0
        return np.append(is_used.cumsum(dtype=np.int32) - 1, np.int32(_NO_BIN))[packing]
