"""Rows that hold arrays of different length, taken some at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

VALUES_AT_ONCE = 1_000_000


def line_ranges(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows with up to ``VALUES_AT_ONCE`` values together, or one row with
    more.  Row ``i`` has the values from ``ends[i]`` to ``ends[i + 1]``."""
    at = 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + VALUES_AT_ONCE, "right")) - 1)
        yield at, to
        at = to
