"""Weights that give every group the same mix of several margins (raking).

The work runs on counts per cell, one cell being a group and one value of each
margin. Margins are allow-listed categories, so there are at most a few
hundred cells, however many rows they count.
"""

from __future__ import annotations

import pandas as pd


def common_cells(cells: pd.DataFrame, group: str, margins: list[str]) -> pd.DataFrame:
    """Drop cells whose margin values some group lacks, until no such value remains."""
    while True:
        groups = cells[group].nunique()
        keep = pd.Series(True, index=cells.index)
        for m in margins:
            keep &= cells.groupby(m)[group].transform("nunique") == groups
        if keep.all():
            return cells
        cells = cells[keep]


def rake(cells: pd.DataFrame, group: str, margins: list[str], tolerance: float = 1e-10, max_passes: int = 100_000) -> pd.DataFrame:
    """Add `weight` to cells with their row count `n`: mean 1 in every group, and every margin value's weighted
    share equal to its share of all rows. Raises if no such weights are found."""
    cells = common_cells(cells, group, margins).assign(weight=1.0)
    target = {m: cells.groupby(m)["n"].sum() / cells["n"].sum() for m in margins}
    size = cells.groupby(group)["n"].transform("sum")
    for _ in range(max_passes):
        error = 0.0
        for m in margins:
            share = (cells["n"] * cells["weight"] / size).groupby([cells[group], cells[m]]).transform("sum")
            factor = cells[m].map(target[m]) / share
            error = max(error, (factor - 1).abs().max()) if len(cells) else 0.0
            cells["weight"] *= factor
        if error < tolerance:
            return cells
    raise ValueError("the margins can't be brought to a common mix")
