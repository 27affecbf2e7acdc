"""Texts of invented words."""

from __future__ import annotations

import random


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioutnsrlé") for _ in range(rng.randint(2, 9))) for _ in range(count)]
