"""Calm and turbulent periods of a price history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least variance that counts, so that days without any change don't make a regime of their own worthwhile.
LEAST_VARIANCE = 1e-8


def best_cut(squares: np.ndarray, shortest: int) -> list[int]:
    """Where the regimes of a series of squared returns start, for the least total cost.

    A regime of ``n`` returns costs ``n * ln(variance) + 2 * ln(N)``.  The best cut of each rest of the series follows from
    those of the shorter rests.  Of equally good cuts the one with fewer regimes counts, then the earlier start.
    """
    n = len(squares)
    if n < shortest:
        return []
    sums = np.concatenate([[0.0], np.cumsum(squares)])
    cost, regimes, follows = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = 0.0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        size = ends - start
        total = size * np.log(np.maximum((sums[ends] - sums[start]) / size, LEAST_VARIANCE)) + 2 * np.log(n) + cost[ends]
        least = total.min()
        equal = ends[total <= least + 1e-9 * (1 + abs(least))]  # what differs by rounding only is a tie
        follows[start] = equal[np.argmin(regimes[equal])]
        cost[start], regimes[start] = least, regimes[follows[start]] + 1
    starts = [0]
    while follows[starts[-1]] < n:
        starts.append(int(follows[starts[-1]]))
    return starts


def volatility_regimes(returns: DataFrame, shortest: int = 20) -> DataFrame:
    """Each ticker's consecutive regimes from ``returns(ticker, trade_date, log_return)``, at least ``shortest`` returns each.

    A ticker has one return for each trading day, so its series is bounded by the calendar and fits one task.  Returns
    that are NULL or not finite are left out.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        squares = rows["log_return"].to_numpy() ** 2
        starts = best_cut(squares, shortest)
        ends, days = [*starts[1:], len(rows)][:len(starts)], rows["trade_date"].to_numpy()
        return pd.DataFrame({
            "ticker": rows["ticker"].iloc[0], "regime": range(1, len(starts) + 1), "start_date": [days[a] for a in starts], "end_date": [days[b - 1] for b in ends],
            "returns": [b - a for a, b in zip(starts, ends, strict=True)],
            "volatility": [float(np.sqrt(252 * squares[a:b].mean())) for a, b in zip(starts, ends, strict=True)]}).astype({"ticker": object, "start_date": object, "end_date": object})

    finite = returns.where(F.abs("log_return") < float("inf")).select("ticker", "trade_date", "log_return")
    return finite.groupBy("ticker").applyInPandas(cut, "ticker string, regime int, start_date date, end_date date, returns long, volatility double")
