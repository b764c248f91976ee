"""Market-data jobs over stock ticks: ordered series, moving averages, correlation.

Ticks arrive out of time order and about 1% are exact repeats; jobs that
speak of ticks collapse exact repeats first.  Per-symbol ordered work uses a
global (symbol, time) index rather than one window task per symbol, because
a single symbol may hold a large share of all ticks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.functions.scalar import price_math_columns
from sparkworks.operators.relational import trailing_mean, with_row_index
from sparkworks.operators.stats import correlation_p_value, correlation_pair, pairwise_correlation, pairwise_rank_correlation
from sparkworks.sources.tables import read_table

QUOTE_COLUMNS = ["symbol", "ts", "price", "volume"]


def _distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes", QUOTE_COLUMNS).distinct()


def moving_average_quotes(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Mean price over each tick and up to ``n - 1`` preceding ticks of its symbol."""
    ticks = _distinct_quotes(spark, data_dir).where(F.col("price").isNotNull())
    return trailing_mean(ticks, "symbol", ["ts", "price", F.col("volume").asc_nulls_first()], "price", n) \
        .select("symbol", "ts", "price", "moving_avg")


MOVING_AVERAGE_QUOTES_SQL = """
WITH q AS (SELECT DISTINCT symbol, ts, price, volume FROM quotes WHERE price IS NOT NULL)
SELECT symbol, ts, price,
       avg(price) OVER (PARTITION BY symbol ORDER BY ts, price, volume NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM q
"""


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and UTC day, the price of the last tick (ties to the larger price)."""
    ticks = _distinct_quotes(spark, data_dir).where(F.col("price").isNotNull())
    return (ticks.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.max(F.struct("ts", "price")).alias("_last"))
            .select("symbol", "day", F.col("_last.price").alias("close")))


def moving_average_by_days(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per symbol and day with a close, the mean of its closes of the last ``days`` calendar days.

    Days without a close are neither filled in nor counted.  A symbol has at most one close a day, so
    its window stays small however many ticks it has."""
    if days < 1:
        raise ValueError("the window must be at least one day long")
    number = F.unix_date("day")
    window = Window.partitionBy("symbol").orderBy(number).rangeBetween(-(days - 1), 0)
    return daily_closes(spark, data_dir).select(
        "symbol", "day", "close", F.avg("close").over(window).alias("moving_avg"), F.count("close").over(window).alias("closes"))


def _compact_number(x: Column) -> Column:
    """Up to 4 decimals without trailing zeros (12.5, 100)."""
    return F.regexp_replace(F.regexp_replace(F.format_string("%.4f", x), "0+$", ""), "\\.$", "")


def quote_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, its daily closes as one 'yyyy-MM-dd,close;...' text in date order."""
    closes = daily_closes(spark, data_dir)
    grouped = closes.groupBy("symbol").agg(F.array_sort(F.collect_list(F.struct("day", "close"))).alias("_s"))
    text = F.array_join(F.transform("_s", lambda e: F.concat(F.date_format(e["day"], "yyyy-MM-dd"), F.lit(","),
                                                             _compact_number(e["close"]))), ";")
    return grouped.select("symbol", F.size("_s").cast("bigint").alias("days"), text.alias("series"))


DAILY_CLOSES_CTE = """
q AS (SELECT DISTINCT symbol, ts, price, volume FROM quotes WHERE price IS NOT NULL),
c AS (SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, arg_max(price, (ts, price)) AS close FROM q GROUP BY 1, 2)"""

MOVING_AVERAGE_BY_DAYS_SQL = f"""
WITH {DAILY_CLOSES_CTE}
SELECT a.symbol, a.day, a.close, avg(b.close) AS moving_avg, count(*) AS closes
FROM c a JOIN c b ON a.symbol = b.symbol AND b.day BETWEEN a.day - 6 AND a.day GROUP BY ALL
"""

QUOTE_DAILY_SERIES_SQL = f"""
WITH {DAILY_CLOSES_CTE}
SELECT symbol, count(*) AS days,
       string_agg(strftime(day, '%Y-%m-%d') || ',' ||
                  regexp_replace(regexp_replace(printf('%.4f', close), '0+$', ''), '\\.$', ''), ';' ORDER BY day) AS series
FROM c GROUP BY symbol
"""


def symbol_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily closes for every symbol pair, with a t-based two-sided p-value."""
    found = pairwise_correlation(daily_closes(spark, data_dir), "symbol", ["day"], "close")
    r, n = F.col("r"), F.col("n")
    t = F.when(F.abs(r) < 1, F.abs(r) * F.sqrt((n - 2) / (1 - r * r)))
    return found.select(F.col("series_a").alias("symbol_a"), F.col("series_b").alias("symbol_b"), "n", "r", t.alias("t"),
                        correlation_p_value(r, n).alias("p_value"))


def price_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of tick price and volume."""
    ticks = _distinct_quotes(spark, data_dir).where(F.col("price").isNotNull() & F.col("volume").isNotNull())
    return correlation_pair(ticks, "price", "volume")


PRICE_VOLUME_CORRELATION_SQL = """
WITH q AS (SELECT DISTINCT symbol, ts, price, volume FROM quotes WHERE price IS NOT NULL AND volume IS NOT NULL),
r AS (SELECT price, volume,
             rank() OVER (ORDER BY price) + (count(*) OVER (PARTITION BY price) - 1) / 2.0 AS rp,
             rank() OVER (ORDER BY volume) + (count(*) OVER (PARTITION BY volume) - 1) / 2.0 AS rv FROM q)
SELECT 'pearson' AS method, count(*) AS n, covar_samp(price, volume) / nullif(stddev_samp(price) * stddev_samp(volume), 0) AS correlation FROM r
UNION ALL
SELECT 'spearman', count(*), covar_samp(rp, rv) / nullif(stddev_samp(rp) * stddev_samp(rv), 0) FROM r
"""


def quote_math_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric semantics on every tick: |ln(p/100)|, sqrt, square, truncation, widening."""
    q = read_table(spark, data_dir, "quotes", QUOTE_COLUMNS)
    return q.select("symbol", "ts", "price", *price_math_columns(F.col("price"), F.col("volume")))


QUOTE_MATH_FUNCTIONS_SQL = """
SELECT symbol, ts, price, abs(ln(price / 100)) AS log_return_abs, sqrt(price) AS root, pow(price, 2) AS squared,
       CAST(trunc(price) AS BIGINT) AS whole, CAST(volume AS DOUBLE) AS volume_double FROM quotes
"""


def sorted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ticks in global time order, written as range-partitioned sorted files, with positions."""
    q = read_table(spark, data_dir, "quotes", QUOTE_COLUMNS)
    order = [F.col("ts").asc(), F.col("symbol").asc(), F.col("price").asc_nulls_last(),
             F.col("volume").asc_nulls_last()]
    return with_row_index(q, order, name="pos").select("pos", "symbol", "ts", "price", "volume")


SORTED_QUOTES_SQL = """
SELECT row_number() OVER (ORDER BY ts, symbol, price NULLS LAST, volume NULLS LAST) - 1 AS pos, symbol, ts, price, volume FROM quotes
"""


def temperature_secondary_sort(spark: SparkSession, data_dir: str, descending: bool = False) -> DataFrame:
    """Per (year, month), every non-null temperature in numeric order, repeats kept."""
    temps = read_table(spark, data_dir, "temperatures", ["year", "month", "temperature"]).where(
        F.col("temperature").isNotNull())
    grouped = temps.groupBy("year", "month").agg(F.array_sort(F.collect_list("temperature")).alias("temperatures"),
                                                 F.count(F.lit(1)).alias("readings"))
    if descending:
        grouped = grouped.withColumn("temperatures", F.reverse("temperatures"))
    return grouped


TEMPERATURE_SECONDARY_SORT_SQL = """
SELECT year, month, list_sort(list(temperature)) AS temperatures, count(*) AS readings
FROM temperatures WHERE temperature IS NOT NULL GROUP BY year, month
"""


def station_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of the monthly mean temperatures of every two stations, over the months they share."""
    readings = read_table(spark, data_dir, "temperatures", ["year", "month", "day", "temperature", "station_id"]).distinct()
    monthly = (readings.where("temperature is not null").groupBy("station_id", "year", "month")
               .agg(F.avg("temperature").alias("mean")))
    return pairwise_rank_correlation(monthly, "station_id", ["year", "month"], "mean").select(
        F.col("series_a").alias("station_a"), F.col("series_b").alias("station_b"), "n",
        F.round("rho", 6).alias("rho"), F.round("p_value", 6).alias("p_value"))


def consistent_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product of monthly growth: the geometric mean of each symbol's places among all symbols.

    Growth is the month's last price over that of the calendar month before; equal growth shares the
    mean of its places.  Ticks are reduced to one close per symbol and month before anything is ranked."""
    ticks = read_table(spark, data_dir, "quotes", ["symbol", "ts", "price"]).where("price > 0 and price < double('infinity')")
    closes = (ticks.groupBy("symbol", F.trunc("ts", "month").alias("month"))
              .agg(F.max(F.struct("ts", "price"))["price"].alias("close")))
    history = Window.partitionBy("symbol").orderBy("month")
    growth = (closes.withColumns({"before": F.lag("close").over(history), "last": F.lag("month").over(history)})
              .where(F.col("last") == F.add_months("month", -1))
              .select("symbol", "month", (F.col("close") / F.col("before")).alias("growth")))
    equal = F.count("*").over(Window.partitionBy("month", "growth"))
    place = F.rank().over(Window.partitionBy("month").orderBy(F.desc("growth"))) + (equal - 1) / 2
    return growth.select("symbol", place.alias("place")).groupBy("symbol").agg(
        F.count("*").alias("months"), F.exp(F.avg(F.log("place"))).alias("rank_product"))


CONSISTENT_GAINERS_SQL = """
WITH c AS (SELECT symbol, date_trunc('month', ts) AS month, price AS close FROM quotes
           WHERE price > 0 AND isfinite(price)
           QUALIFY row_number() OVER (PARTITION BY symbol, date_trunc('month', ts) ORDER BY ts DESC, price DESC) = 1),
g AS (SELECT a.symbol, a.month, a.close / b.close AS growth
      FROM c a JOIN c b ON a.symbol = b.symbol AND b.month = a.month - INTERVAL 1 MONTH),
r AS (SELECT x.symbol, x.month, count(*) FILTER (WHERE y.growth > x.growth) + (count(*) FILTER (WHERE y.growth = x.growth) + 1) / 2 AS place
      FROM g x JOIN g y ON x.month = y.month GROUP BY x.symbol, x.month)
SELECT symbol, count(*) AS months, exp(avg(ln(place))) AS rank_product FROM r GROUP BY symbol
"""
