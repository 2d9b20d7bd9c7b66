"""Test banded alignment and patience diff against a reference longest common subsequence (LCS)."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmill.llm.alignment import PatienceDiff, has_common_subsequence

SEQUENCES = st.lists(st.integers(0, 6), max_size=30)


def lcs_length(left: list[int], right: list[int]) -> int:
    row = [0] * (len(right) + 1)
    for item in left:
        prev_row, row = row, [0]
        for j, candidate in enumerate(right):
            row.append(
                prev_row[j] + 1 if item == candidate else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def assert_alignment_matches_lcs(left: list[int], right: list[int]) -> None:
    max_length = lcs_length(left, right)
    assert has_common_subsequence(np.array(left), np.array(right), max_length)
    assert not has_common_subsequence(np.array(left), np.array(right), max_length + 1)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_lcs_for_short_sequences(left, right):
    assert_alignment_matches_lcs(left, right)


@pytest.mark.parametrize("seed", range(12))
def test_banded_alignment_matches_lcs_far_from_diagonal(seed):
    rng = random.Random(seed)
    left = rng.choices(range(rng.choice([4, 1000])), k=600)
    shift = rng.randrange(250)
    right = [item for item in left[shift:] if rng.random() < 0.95] + left[
        : rng.randrange(300)
    ]
    assert_alignment_matches_lcs(left, right)


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_patience_diff_matches_equal_lines_in_order(old, new):
    matches = PatienceDiff(old).matches(new)
    assert all(new[i] == old[j] for i, j in matches)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(old) & set(new))


@settings(deadline=None)
@given(st.permutations(range(12)), st.permutations(range(4, 16)))
def test_patience_diff_is_optimal_for_unique_lines(old, new):
    assert len(PatienceDiff(old).matches(new)) == lcs_length(old, new)


def test_patience_diff_prefers_unique_lines_over_repeated_lines():
    assert PatienceDiff("}}}ax").matches("a}}}y") == [(0, 3)]
