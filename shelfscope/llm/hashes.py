"""Hashes of sequences, for many sequences at a time."""

from __future__ import annotations

import numpy as np


def chained(key: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A well-spread number for the values behind ``key`` and the next ones, in this order."""
    mixed = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + values.view(np.uint64)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))
