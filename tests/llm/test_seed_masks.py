"""Every placement of three changed words in short passages leaves a seed whole."""

from __future__ import annotations

from itertools import combinations

import pytest

from dagledger.llm.decontamination import MASKS


@pytest.mark.parametrize("words", [15, 16])
def test_masks_cover_three_changed_words(words):
    seeds = [{at + k for k, used in enumerate(mask) if used == "1"} for mask in MASKS for at in range(words - len(mask) + 1)]
    assert all(any(seed.isdisjoint(changed) for seed in seeds) for changed in combinations(range(1, words - 1), 3))
