"""Exponential moving averages for grouped pandas batches.

The EMA is recursive, so no window frame expresses it.  These helpers run
inside ``applyInPandas`` on one chunk of a key's series (see
``barsmith.operators.series``).  The first value is the seed, missing values
are skipped, and a constant series stays exactly constant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def ema_values(values: pd.Series, span: int) -> pd.Series:
    """EMA of ``values``; missing where they are."""
    return values.ewm(span=span, adjust=False, ignore_na=True).mean().where(values.notna())


def macd_values(closes: pd.Series, ranks: pd.Series, fast: int, slow: int, signal: int) -> tuple[pd.Series, pd.Series]:
    """MACD line and signal line along one ordered series.

    ``macd`` is defined from rank ``max(fast, slow) - 1``; the signal EMA
    seeds on the first defined macd and is defined ``signal - 1`` ranks later.
    """
    start = max(fast, slow) - 1
    macd = (ema_values(closes, fast) - ema_values(closes, slow)).where(ranks >= start)
    return macd, ema_values(macd, signal).where(ranks >= start + signal - 1)


def crossings(macd: np.ndarray, signal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows on which ``macd`` comes to lie above ``signal``, and below it."""
    now, before = (macd[1:], signal[1:]), (macd[:-1], signal[:-1])
    first = np.zeros(min(1, len(macd)), bool)
    return (np.concatenate([first, (now[0] > now[1]) & (before[0] <= before[1])]),
            np.concatenate([first, (now[0] < now[1]) & (before[0] >= before[1])]))


def rising(values: np.ndarray, steps: int) -> np.ndarray:
    """Rows whose last ``steps`` changes are all positive; a missing value is no rise."""
    ups = np.concatenate([[0], np.cumsum(np.diff(values, prepend=np.nan) > 0)])
    out = np.zeros(len(values), bool)
    out[steps:] = ups[steps + 1:] - ups[1:-steps] == steps
    return out


def nullable(values) -> pd.Series:
    """A float column whose missing values travel to Spark as NULL, not NaN."""
    return pd.Series(pd.array(values, dtype="Float64"))


class AffineScan:
    """Composes steps ``v -> factor * v + add`` along runs of rows, batch after batch.

    For each row, :meth:`before` gives the one step that stands for all earlier
    rows of its run; a run may go on in the next batch.  The composition doubles
    its reach each time, so no row is visited by Python.
    """

    def __init__(self):
        self.run, self.last = None, (1.0, 0.0)

    def before(self, runs: np.ndarray, factor: np.ndarray, add: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(runs)
        if not n:
            return factor, add
        starts = np.append(runs[0] != self.run, runs[1:] != runs[:-1])
        # Row i takes the step of the row before it, or none where its run starts.
        earlier = self.last if not starts[0] else (1.0, 0.0)
        f = np.where(starts, 1.0, np.append(earlier[0], factor[:-1]))
        a = np.where(starts, 0.0, np.append(earlier[1], add[:-1]))
        whole, reach = starts.copy(), 1
        whole[0] = True
        while reach < n and not whole.all():
            open_ = np.flatnonzero(~whole[reach:]) + reach
            f_open, a_open = f[open_] * f[open_ - reach], f[open_] * a[open_ - reach] + a[open_]
            done = whole[open_ - reach]
            f[open_], a[open_], whole[open_] = f_open, a_open, done
            reach *= 2
        self.run, self.last = runs[-1], (factor[-1] * f[-1], factor[-1] * a[-1] + add[-1])
        return f, a
