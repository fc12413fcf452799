"""Hyperparameter grid expansion and validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

Grid = Mapping[str, Sequence] | Sequence[Mapping[str, Sequence]]


def expand_grid(settings_type: type, grid: Grid) -> list:
    """Expand a grid or list of grids into distinct candidates, in order and with the last parameter varying fastest.

    Building every candidate up front means that an invalid one fails before any fitting starts.
    """
    candidates = [
        settings_type(**dict(zip(subgrid, values)))
        for subgrid in ([grid] if isinstance(grid, Mapping) else grid)
        for values in product(*subgrid.values())
    ]
    require(bool(candidates), "the grid has no candidates")
    return list(dict.fromkeys(candidates))


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
