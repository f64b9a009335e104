"""Trade analytics over staged lines.

A *trade* is a distinct staged row (exact repeats once) with a customer,
valid currency codes on both sides, both amounts positive, and a trade day
formed by its date parts.  Sums are 64-bit.  Every report is a grouped
aggregation that Spark combines map-side before shuffling, so a heavy
customer or currency pair adds no skew beyond one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow.functions.codes import currency_code, staged_trade_day
from zoneflow.storage import stored
from zoneflow.operators.identity import dealt_by_content
from zoneflow.operators.quantiles import lower_median
from zoneflow.schemas import STAGED_LINE_COLUMNS
from zoneflow.sqlref import TRADES_CTE


def trades(lines: DataFrame) -> DataFrame:
    """Distinct valid trades with ``from_code``, ``to_code`` and ``trade_day`` added.

    Rows are filtered first (the simple predicates reach the Parquet scan),
    de-duplicated on the staged columns alone (hash aggregates), and only
    then given their derived columns.
    """
    valid = lines.select(*STAGED_LINE_COLUMNS).where(
        F.col("customer_id").isNotNull()
        & (F.col("from_currency_amount") > 0) & (F.col("to_currency_amount") > 0)
        & currency_code("from_currency").isNotNull() & currency_code("to_currency").isNotNull()
        & staged_trade_day().isNotNull())
    return dealt_by_content(valid).distinct().select(
        *STAGED_LINE_COLUMNS,
        currency_code("from_currency").alias("from_code"),
        currency_code("to_currency").alias("to_code"),
        staged_trade_day().alias("trade_day"))


def _long(c: str) -> F.Column:
    return F.col(c).cast("long")


def daily_pair_volume(lines: DataFrame) -> DataFrame:
    """Per trade day and currency pair: trades, total sold and total bought."""
    return (trades(lines).groupBy("trade_day", "from_code", "to_code")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum(_long("from_currency_amount")).alias("sold_total"),
                 F.sum(_long("to_currency_amount")).alias("bought_total")))


def customer_daily_turnover(lines: DataFrame) -> DataFrame:
    """Per customer, trade day and currency sold: trades and total sold."""
    return (trades(lines).groupBy("customer_id", "trade_day", "from_code")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum(_long("from_currency_amount")).alias("sold_total")))


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("rate", F.col("to_currency_amount").cast("double") / F.col("from_currency_amount").cast("double"))


def daily_rate_stats(lines: DataFrame) -> DataFrame:
    """Per trade day and pair: least, greatest and mean implied rate (bought / sold)."""
    return (_with_rate(trades(lines)).groupBy("trade_day", "from_code", "to_code")
            .agg(F.count(F.lit(1)).alias("n_trades"), F.min("rate").alias("min_rate"),
                 F.max("rate").alias("max_rate"), F.avg("rate").alias("avg_rate")))


def rate_outliers(lines: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trades whose rate is more than ``factor`` times off the lower median rate of their pair that day."""
    keys = ["trade_day", "from_code", "to_code"]
    # The trades feed three branches (bracket, counts, flagging): compute them once.
    rated = stored(_with_rate(trades(lines)).select(
        "customer_id", *keys, "from_currency_amount", "to_currency_amount", "rate"))
    medians = lower_median(rated, keys, "rate", "median_rate").select(*keys, "median_rate")
    flagged = rated.join(medians, keys).where(
        (F.col("rate") > F.col("median_rate") * factor) | (F.col("rate") < F.col("median_rate") / factor))
    return flagged.select("customer_id", "trade_day", "from_code", "to_code", "from_currency_amount",
                          "to_currency_amount", "rate", "median_rate")


def top_customers_by_trades(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most trades (ties to the lower id), with distinct trade days."""
    per = (trades(lines).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n_trades"), F.count_distinct("trade_day").alias("n_days")))
    top = per.orderBy(F.desc("n_trades"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("n_trades"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "n_trades", "n_days")


def _currency_legs(lines: DataFrame) -> DataFrame:
    """Two rows per trade: the bought leg (+to amount) and the sold leg (-from amount)."""
    t = trades(lines)
    legs = F.explode(F.array(
        F.struct(F.col("to_code").alias("currency"), _long("to_currency_amount").alias("gain"),
                 F.lit(0).cast("long").alias("loss")),
        F.struct(F.col("from_code").alias("currency"), F.lit(0).cast("long").alias("gain"),
                 _long("from_currency_amount").alias("loss"))))
    return t.select("customer_id", "trade_day", legs.alias("leg")).select(
        "customer_id", "trade_day", "leg.currency", "leg.gain", "leg.loss")


def currency_net_flow(lines: DataFrame) -> DataFrame:
    """Per currency and trade day: total bought, total sold and net (bought - sold)."""
    return (_currency_legs(lines).groupBy("currency", "trade_day")
            .agg(F.sum("gain").alias("bought"), F.sum("loss").alias("sold"))
            .withColumn("net", F.col("bought") - F.col("sold")))


def customer_net_position(lines: DataFrame) -> DataFrame:
    """Per customer, currency and active day: the day's net and the running position through that day.

    Legs are first reduced to one row per (customer, currency, day), so the
    running-sum window sees at most one row per day of a customer's currency.
    """
    daily = (_currency_legs(lines).groupBy("customer_id", "currency", "trade_day")
             .agg((F.sum("gain") - F.sum("loss")).alias("day_net")))
    upto = Window.partitionBy("customer_id", "currency").orderBy("trade_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("position", F.sum("day_net").over(upto))


def customer_activity_span(lines: DataFrame) -> DataFrame:
    """Per customer: first and last trade day, distinct active days and trades."""
    return (trades(lines).groupBy("customer_id")
            .agg(F.min("trade_day").alias("first_day"), F.max("trade_day").alias("last_day"),
                 F.count_distinct("trade_day").alias("n_days"), F.count(F.lit(1)).alias("n_trades")))


def _usd_prices(rows: DataFrame) -> DataFrame:
    """Per currency and day with trades against USD: the lower median of dollars paid or got for one unit."""
    sells_usd = F.col("from_code") == "USD"
    per_unit = F.when(sells_usd, F.col("sold") / F.col("bought")).otherwise(F.col("bought") / F.col("sold"))
    quotes = rows.where(sells_usd != (F.col("to_code") == "USD")).select(
        F.when(sells_usd, F.col("to_code")).otherwise(F.col("from_code")).alias("code"), "trade_day",
        per_unit.alias("quote"))
    return lower_median(quotes, ["code", "trade_day"], "quote", "price").select("code", "trade_day", "price")


def customer_usd_turnover(lines: DataFrame) -> DataFrame:
    """Per customer and trade day: trades, those without a price, and the dollar worth of what the others sold.

    A currency is worth its median price of the day against USD or, on a day
    without such trades, that of the latest earlier day.  Trades are summed per
    customer, day and currency before they meet the prices, of which there is
    one per currency and day.
    """
    rows = stored(trades(lines).select("customer_id", "trade_day", "from_code", "to_code",
                                       _long("from_currency_amount").alias("sold"),
                                       _long("to_currency_amount").alias("bought")), "trades")
    sold = rows.groupBy("customer_id", "trade_day", F.col("from_code").alias("code")).agg(
        F.count("*").alias("n"), F.sum("sold").alias("sold"))
    wanted = rows.select(F.col("from_code").alias("code"), "trade_day", F.lit(None).cast("double").alias("price"))
    by_day = _usd_prices(rows).unionByName(wanted.distinct()).groupBy("code", "trade_day").agg(
        F.max("price").alias("price"))
    latest = F.last("price", ignorenulls=True).over(Window.partitionBy("code").orderBy("trade_day"))
    prices = by_day.select("code", "trade_day", F.when(F.col("code") == "USD", 1.0).otherwise(latest).alias("price"))
    return sold.join(prices, ["code", "trade_day"]).groupBy("customer_id", "trade_day").agg(
        F.sum("n").alias("n_trades"),
        F.sum(F.when(F.col("price").isNull(), F.col("n")).otherwise(0)).alias("n_unpriced"),
        F.sum(F.col("sold") * F.col("price")).alias("usd_sold"))


# Reference SQL (DuckDB) of each report, over the tables as views.

DAILY_PAIR_VOLUME_SQL = f"""WITH {TRADES_CTE}
SELECT trade_day, from_code, to_code, count(*) AS n_trades,
       sum(from_currency_amount)::BIGINT AS sold_total, sum(to_currency_amount)::BIGINT AS bought_total
FROM trades GROUP BY ALL"""

CUSTOMER_DAILY_TURNOVER_SQL = f"""WITH {TRADES_CTE}
SELECT customer_id, trade_day, from_code, count(*) AS n_trades, sum(from_currency_amount)::BIGINT AS sold_total
FROM trades GROUP BY ALL"""

DAILY_RATE_STATS_SQL = f"""WITH {TRADES_CTE}, r AS (
    SELECT *, to_currency_amount::DOUBLE / from_currency_amount::DOUBLE AS rate FROM trades)
SELECT trade_day, from_code, to_code, count(*) AS n_trades, min(rate) AS min_rate, max(rate) AS max_rate,
       avg(rate) AS avg_rate
FROM r GROUP BY ALL"""

RATE_OUTLIERS_SQL = f"""WITH {TRADES_CTE}, r AS (
    SELECT *, to_currency_amount::DOUBLE / from_currency_amount::DOUBLE AS rate FROM trades),
m AS (SELECT trade_day, from_code, to_code, quantile_disc(rate, 0.5) AS median_rate FROM r GROUP BY ALL)
SELECT customer_id, trade_day, from_code, to_code, from_currency_amount, to_currency_amount, rate, median_rate
FROM r JOIN m USING (trade_day, from_code, to_code)
WHERE rate > median_rate * 10 OR rate < median_rate / 10"""

TOP_CUSTOMERS_BY_TRADES_SQL = f"""WITH {TRADES_CTE}
SELECT (row_number() OVER (ORDER BY count(*) DESC, customer_id))::INTEGER AS rank, customer_id,
       count(*) AS n_trades, count(DISTINCT trade_day) AS n_days
FROM trades GROUP BY customer_id ORDER BY n_trades DESC, customer_id LIMIT 10"""

CURRENCY_NET_FLOW_SQL = f"""WITH {TRADES_CTE}, legs AS (
    SELECT to_code AS currency, trade_day, to_currency_amount AS gain, 0 AS loss FROM trades
    UNION ALL SELECT from_code, trade_day, 0, from_currency_amount FROM trades)
SELECT currency, trade_day, sum(gain)::BIGINT AS bought, sum(loss)::BIGINT AS sold,
       (sum(gain) - sum(loss))::BIGINT AS net
FROM legs GROUP BY ALL"""

CUSTOMER_NET_POSITION_SQL = f"""WITH {TRADES_CTE}, legs AS (
    SELECT customer_id, to_code AS currency, trade_day, to_currency_amount::BIGINT AS amt FROM trades
    UNION ALL SELECT customer_id, from_code, trade_day, -from_currency_amount::BIGINT FROM trades),
d AS (SELECT customer_id, currency, trade_day, sum(amt)::BIGINT AS day_net FROM legs GROUP BY ALL)
SELECT customer_id, currency, trade_day, day_net,
       (sum(day_net) OVER (PARTITION BY customer_id, currency ORDER BY trade_day))::BIGINT AS position
FROM d"""

CUSTOMER_ACTIVITY_SPAN_SQL = f"""WITH {TRADES_CTE}
SELECT customer_id, min(trade_day) AS first_day, max(trade_day) AS last_day,
       count(DISTINCT trade_day) AS n_days, count(*) AS n_trades
FROM trades GROUP BY customer_id"""

CUSTOMER_USD_TURNOVER_SQL = f"""WITH {TRADES_CTE}, quotes AS (
    SELECT to_code AS code, trade_day, from_currency_amount::DOUBLE / to_currency_amount AS quote
    FROM trades WHERE from_code = 'USD' AND to_code <> 'USD'
    UNION ALL SELECT from_code, trade_day, to_currency_amount::DOUBLE / from_currency_amount
    FROM trades WHERE to_code = 'USD' AND from_code <> 'USD'),
prices AS (SELECT code, trade_day AS priced_day, quantile_disc(quote, 0.5) AS price FROM quotes GROUP BY ALL),
sold AS (SELECT customer_id, trade_day, from_code, count(*) AS n, sum(from_currency_amount)::BIGINT AS sold
         FROM trades GROUP BY ALL),
priced AS (SELECT s.*, CASE WHEN from_code = 'USD' THEN 1 ELSE price END AS price
           FROM sold s ASOF LEFT JOIN prices p ON s.from_code = p.code AND s.trade_day >= p.priced_day)
SELECT customer_id, trade_day, sum(n)::BIGINT AS n_trades,
       coalesce(sum(n) FILTER (price IS NULL), 0)::BIGINT AS n_unpriced, sum(sold * price) AS usd_sold
FROM priced GROUP BY ALL"""
