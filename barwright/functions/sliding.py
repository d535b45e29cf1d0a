"""Means and deviations of sliding windows, at a cost that does not depend on their length.

Rows are cut into blocks as long as the window, counted from a series' first row.  A
window is then the end of one block and the beginning of the next, both known from
running sums within the block.  Nothing is ever subtracted from a sum, so no
accuracy is lost, and a value depends on a row's place in its series only, not on
where a computation began.
"""

from __future__ import annotations

import numpy as np


class Windows:
    """The windows of ``length`` rows that end at each of ``count`` rows, the first being row ``first`` (from 0) of its series."""

    def __init__(self, first: int, count: int, length: int):
        self.before, self.count, self.length = first % length, count, length
        self.end = np.arange(count) + self.before
        start = self.end - length + 1
        #: Where the part in an earlier block begins, and which windows have one.
        self.start, self.two = start.clip(min=0), (start > 0) & (start % length > 0)

    def blocks(self, x: np.ndarray) -> np.ndarray:
        """The values in blocks, with 0 where there is no row."""
        padded = np.zeros(-(-(self.before + self.count) // self.length) * self.length)
        padded[self.before : self.before + self.count] = x
        return padded.reshape(-1, self.length)

    def parts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the sum of its rows in the earlier block, and of those in its last."""
        earlier = np.cumsum(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[self.start]
        return np.where(self.two, earlier, 0.0), np.cumsum(blocks, axis=1).ravel()[self.end]


def means(x: np.ndarray, known: np.ndarray, first: int, length: int) -> np.ndarray:
    """The mean of the known values among the last ``length``; NaN if there is none."""
    windows = Windows(first, len(x), length)
    total = sum(windows.parts(windows.blocks(np.where(known, x, 0.0))))
    count = sum(windows.parts(windows.blocks(known)))
    return np.divide(total, count, out=np.full(len(x), np.nan), where=count > 0)


def deviations(x: np.ndarray, known: np.ndarray, first: int, length: int) -> np.ndarray:
    """The sample standard deviation of the known values among the last ``length``; NaN below two."""
    windows = Windows(first, len(x), length)
    held, values = windows.blocks(known), windows.blocks(np.where(known, x, 0.0))
    # Squares are of distances from the block's first value, which no later row changes;
    # the two parts of a window are then merged.
    usual = (held > 0) & np.isfinite(values)
    centre = np.where(usual, values, 0.0)[np.arange(len(values)), usual.argmax(1)]
    apart = np.where(held > 0, values - centre[:, None], 0.0)
    with np.errstate(invalid="ignore", divide="ignore"):
        parts = []
        for place, n, total, squares in zip((windows.start, windows.end), *map(windows.parts, (held, apart, apart * apart))):
            mean = np.where(n > 0, total / n, 0.0)
            parts.append((n, mean + centre[place // length], np.maximum(squares - total * mean, 0.0)))
        (n, mean, spread), (n_last, mean_last, spread_last) = parts
        both = n + n_last
        spread = spread + spread_last + np.where((n > 0) & (n_last > 0), (mean_last - mean) ** 2 * n * n_last / both, 0.0)
        return np.where(both > 1, np.sqrt(spread / (both - 1)), np.nan)
