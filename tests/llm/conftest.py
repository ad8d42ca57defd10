"""Short texts for the operator tests, all made up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "so", "vel", "da", "pi", "nor"]


@pytest.fixture(scope="session")
def prose():
    """A function that makes n invented words from a seed."""
    def make(seed: int, n: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(2, 4))) for _ in range(n)]
    return make
