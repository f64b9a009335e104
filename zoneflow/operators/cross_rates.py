"""One consistent US dollar price per currency and day from the trades of all currency pairs.

Each pair's median rate says how two prices differ in logarithm.  The day's
prices are those that fit all its pairs best, weighted by their trades, so a
currency that is never traded against the dollar gets a price through others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.codes import currency_code, staged_trade_day
from zoneflow.operators.identity import dealt_by_content
from zoneflow.operators.quantiles import lower_median
from zoneflow.schemas import STAGED_LINE_COLUMNS
from zoneflow.storage import stored


def pair_rates(lines: DataFrame) -> DataFrame:
    """Per trade day and pair of different codes: trades ``n`` and their lower median rate, bought / sold.

    Exact repeats of a staged row count once; amounts must be positive.
    """
    codes = currency_code("from_currency"), currency_code("to_currency")
    valid = dealt_by_content(lines.select(*STAGED_LINE_COLUMNS).where(
        (F.col("from_currency_amount") > 0) & (F.col("to_currency_amount") > 0) & (codes[0] != codes[1])
        & staged_trade_day().isNotNull())).distinct()
    rated = stored(valid.select(
        staged_trade_day().alias("trade_day"), codes[0].alias("from_code"), codes[1].alias("to_code"),
        (F.col("to_currency_amount").cast("double") / F.col("from_currency_amount")).alias("rate")), "pair-rates")
    return lower_median(rated, ["trade_day", "from_code", "to_code"], "rate", "rate")


def fit_prices(pairs: pd.DataFrame, base: str = "USD") -> pd.DataFrame:
    """Prices in ``base`` of the codes that one day's ``pairs`` link to it; none if it was not traded."""
    codes, ends = np.unique(pairs[["from_code", "to_code"]].to_numpy(str), return_inverse=True)
    sold, bought = ends.reshape(-1, 2).T
    linked, before = codes == base, 0
    while linked.sum() > before:
        before = linked.sum()
        either = linked[sold] | linked[bought]
        linked[sold[either]] = linked[bought[either]] = True
    weight, step = pairs["n"].to_numpy(float), np.log(pairs["rate"].to_numpy(float))
    trades = np.bincount(sold, weight, len(codes)) + np.bincount(bought, weight, len(codes))
    # Where the weighted squares are least, their derivative by each logarithm is 0.
    slopes, right = np.diag(trades), np.bincount(sold, weight * step, len(codes)) - np.bincount(
        bought, weight * step, len(codes))
    np.subtract.at(slopes, (sold, bought), weight)
    np.subtract.at(slopes, (bought, sold), weight)
    free, logs = linked & (codes != base), np.zeros(len(codes))
    logs[free] = np.linalg.solve(slopes[np.ix_(free, free)], right[free])
    return pd.DataFrame({"code": codes[linked], "usd_price": np.exp(logs[linked]),
                         "n_trades": trades[linked].round().astype(np.int64)})


def daily_cross_rates(lines: DataFrame) -> DataFrame:
    """Per trade day and code linked to USD by the day's trades: ``usd_price`` and ``n_trades`` in that code.

    Trades are reduced to one row per day and pair before a day's prices are
    fitted, so a task holds the currency pairs of a day, however many trades.
    """
    def fit(key: tuple, pairs: pd.DataFrame) -> pd.DataFrame:
        return fit_prices(pairs).assign(trade_day=key[0])[["trade_day", "code", "usd_price", "n_trades"]]

    return pair_rates(lines).groupBy("trade_day").applyInPandas(
        fit, "trade_day date, code string, usd_price double, n_trades bigint")
