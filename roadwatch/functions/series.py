"""Short series of numbers: where their level shifts, and how they go on.

A series has at most one value per calendar day or month, so these small
calculations see a bounded number of values however many rows are behind them.
"""

from __future__ import annotations

import numpy as np

#: Costs this close count as equal.
SAME_COST = 1e-9
#: Growth counts as far as it exceeds this many standard errors.
DOUBT = 3


def level_breaks(values: np.ndarray, penalty: float, shortest: int = 2) -> list[int]:
    """Positions at which a new span begins when the series is divided at the
    least cost: squared deviations from each span's mean, plus ``penalty`` per
    break.  Spans have at least ``shortest`` values.  Of equal costs, fewest
    breaks win, then the earliest."""
    count = len(values)
    if count < shortest:
        return []
    centred = values - np.mean(values)
    sums, squares = (np.concatenate([[0.0], np.cumsum(part)]) for part in (centred, centred**2))
    if count < 2 * shortest or squares[count] <= penalty:
        return []
    # What is left from each position on: its cost, its breaks, and where the next span begins.
    cost, breaks, following = np.full(count + 1, np.inf), np.zeros(count + 1, int), np.full(count + 1, count)
    cost[count], breaks[count] = -penalty, -1
    lengths = np.arange(count + 1)
    for start in range(count - shortest, -1, -1):
        # Stops too close to the end cost infinitely much, as no span can begin there.
        first = start + shortest
        spread = squares[first:] - squares[start] - (sums[first:] - sums[start]) ** 2 / lengths[shortest : count - start + 1]
        total = np.maximum(spread, 0) + penalty + cost[first:]
        cheap = (total <= total.min() + SAME_COST).nonzero()[0]
        best = cheap[0] if len(cheap) == 1 else cheap[np.argmin(breaks[first + cheap])]
        cost[start], breaks[start], following[start] = total[best], breaks[first + best] + 1, first + best
    found, at = [], following[0]
    while at < count:
        found.append(int(at))
        at = following[at]
    return found


def expected_value(months: np.ndarray, values: np.ndarray, target: int) -> float | None:
    """What to expect in month ``target`` after the given months (numbered in
    a row): the usual level, with the calendar month's own difference from it
    and yearly growth.  Both count only as far as they stand out from chance, so
    a noisy series gets nearly its mean and a regular one is continued."""
    if not len(months):
        return None
    months, values = months[values > 0], values[values > 0]
    if not len(months):
        return 0.0
    logs, years, season = np.log(values), (months - target) / 12, months % 12
    rows = np.bincount(season, minlength=12)

    def without_season(series: np.ndarray) -> np.ndarray:
        return series - (np.bincount(season, series, 12) / np.maximum(rows, 1))[season]

    x, y = without_season(years), without_season(logs)
    spread, free = (x * x).sum(), len(logs) - np.count_nonzero(rows) - 1
    growth, noise = 0.0, np.var(y)
    if spread > 0 and free > 0:
        growth = (x * y).sum() / spread
        noise = ((y - growth * x) ** 2).sum() / free
        if growth:
            growth *= max(0.0, 1 - DOUBT**2 * noise / spread / growth**2)
    flat = logs - growth * years
    level = flat.mean()
    seasons = np.bincount(season, flat - level, 12)[rows > 0] / rows[rows > 0]
    real = max(np.mean(seasons**2) - noise * np.count_nonzero(rows) / len(logs), 0.0)
    own = season == target % 12
    if own.any():
        share = real * own.sum()
        level += (flat[own].mean() - level) * (share / (share + noise) if share + noise > 0 else 1.0)
    return float(np.exp(level))
