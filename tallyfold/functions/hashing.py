"""Pseudo-random values derived from row ids, reproducible across retries, reruns and repartitioning."""

from __future__ import annotations

import numpy as np

from tallyfold.functions.sql import literal, quoted

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def shuffle_key(id_column: str, seed: int, salt: str) -> str:
    """Return SQL for the MD5 hex digest of ``<seed>:<salt>:<id>``, a random sort key any SQL engine can reproduce."""
    return f"md5(concat({literal(f'{seed}:{salt}:')}, string({quoted(id_column)})))"


def mix_hash(keys: np.ndarray | int, salts: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit SplitMix64 hash for each key and salt, following NumPy broadcasting rules."""
    bits = (
        np.atleast_1d(keys).astype(np.uint64)
        + (np.atleast_1d(salts).astype(np.uint64) + 1) * _INCREMENT
    )
    bits = (bits ^ (bits >> 30)) * _FIRST_MULTIPLIER
    bits = (bits ^ (bits >> 27)) * _SECOND_MULTIPLIER
    return bits ^ (bits >> 31)


def uniform(keys: np.ndarray | int, salts: np.ndarray | int) -> np.ndarray:
    """Return a deterministic uniform sample from [0, 1) for each key and salt."""
    return (mix_hash(keys, salts) >> 11).view(np.int64) * 2.0**-53
