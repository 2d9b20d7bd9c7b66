"""Order MinHash (Marçais et al. 2019) over word shingles, and the similarity it approximates."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rowmill.llm.alignment import has_common_subsequence
from rowmill.llm.support.words import mix64, window_hashes

_MAX_CELLS_PER_BATCH = 2**20


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make repeated shingles unique by mixing the occurrence index into each hash."""
    sorted_shingles = np.sort(shingles)
    if (sorted_shingles[1:] != sorted_shingles[:-1]).all():
        return shingles
    occurrence = np.arange(len(sorted_shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    labelled = np.empty_like(shingles)
    labelled[np.argsort(shingles, kind="stable")] = sorted_shingles + mix64(
        occurrence.astype(np.uint64)
    )
    return labelled


@dataclass(frozen=True)
class OrderMinHash:
    """When two texts are near duplicates, and how such texts are made to meet.

    A text is the sequence of its shingles of `shingle_words` words. The similarity of two is the
    number of shingles that an alignment matches, divided by the number in either text. That is
    their Jaccard similarity if nothing has moved, and less if passages have changed places.

    Each of `n_sketches` hash functions picks the `n_minima` smallest shingles, and a sketch lists
    those in text order. Texts of similarity s agree in a sketch with a probability of about
    s ** n_minima or more. The defaults miss one in 100,000 pairs that lie just at the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_minima: int = 3
    n_sketches: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )
        if min(self.shingle_words, self.n_minima, self.n_sketches) < 1:
            raise ValueError("shingle_words, n_minima and n_sketches must be positive")

    @property
    def match_share(self) -> float:
        """Minimum match count for near duplicates of n and m shingles, as a fraction of n + m."""
        return self.threshold / (1 + self.threshold) - 1e-12

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            mix64(np.arange(1, self.n_sketches + self.n_minima + 1, dtype=np.uint64))
            | 1
        )

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        return mix64(window_hashes(word_hashes, self.shingle_words))

    def sketches(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return one hash per sketch, or an empty array if the text is shorter than one shingle."""
        shingles = self.shingles(word_hashes)
        if not len(shingles):
            return shingles
        labelled = label_occurrences(shingles)
        sketch_coeffs, position_coeffs = np.split(self._multipliers, [self.n_sketches])
        min_indices = np.empty(
            (self.n_sketches, min(self.n_minima, len(shingles))), np.intp
        )
        batch_size = max(_MAX_CELLS_PER_BATCH // len(shingles), 1)
        for start in range(0, self.n_sketches, batch_size):
            hashes = sketch_coeffs[start : start + batch_size, None] * labelled
            for indices in min_indices[start : start + batch_size].T:
                indices[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), indices] = 2**64 - 1
        min_indices.sort(axis=1)
        return (
            shingles[min_indices] @ position_coeffs[: min_indices.shape[1]]
            + sketch_coeffs
        )

    def similar_to(self, word_hashes: np.ndarray) -> Callable[[np.ndarray], bool]:
        """Return an exact predicate for whether another text is a near duplicate of this one."""
        shingles = self.shingles(word_hashes)
        labelled = label_occurrences(shingles)

        def is_similar(other_word_hashes: np.ndarray) -> bool:
            other_shingles = self.shingles(other_word_hashes)
            min_matches = math.ceil(
                self.match_share * (len(shingles) + len(other_shingles))
            )
            common = np.intersect1d(
                labelled, label_occurrences(other_shingles), assume_unique=True
            )
            return len(common) >= min_matches and has_common_subsequence(
                shingles, other_shingles, min_matches
            )

        return is_similar
