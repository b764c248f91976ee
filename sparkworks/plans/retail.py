"""Retail reports over the purchase feed, the catalogue and the shopper master.

Every job starts from the *current* transactions: the feed carries exact
redeliveries and later corrections, and the version with the latest
``ingested_at`` is the one that counts.  Money is summed as
``decimal(38,2)`` so totals do not depend on partitioning or summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.operators.relational import (adjacent_pairs, attach_one_row, intersect_by_key, remove_outliers,
                                             top_n_per_group, with_row_index)
from sparkworks.session import written
from sparkworks.sources.tables import (TRANSACTION_COLUMNS, clean_location, current_transactions, products_dim,
                                       read_table)

MONEY = "decimal(38,2)"


def money_sum(col: str = "amount"):
    """Exact sum of a money column (nulls ignored), rounded to ``decimal(38,2)`` at the end only."""
    return F.sum(F.col(col).cast("decimal(38,10)")).cast(MONEY)


# Shared DuckDB text: the current version of each transaction.
CURRENT_TRANSACTIONS_CTE = """
current_tx AS (
  SELECT * FROM transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1
)"""


# ---------------------------------------------------------------- summary

def purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: purchases, distinct buyers, revenue and the most bought product.

    A purchase is a current row with positive quantity.  The totals are one
    global aggregate; the top product is a per-product count (map-side
    combined, so a hot product costs nothing extra) followed by a top-1.
    """
    buys = current_transactions(spark, data_dir, ["user_id", "product_id", "quantity", "amount"]).where("quantity > 0")
    totals = buys.agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("unique_users"),
        F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("revenue"))
    top = (buys.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("product_id").asc()).limit(1)
           .select(F.col("product_id").alias("top_product"), F.col("n").alias("top_product_purchases")))
    return (attach_one_row(totals, top)
            .select("purchases", "unique_users", "revenue", "top_product",
                    F.coalesce("top_product_purchases", F.lit(0)).cast("bigint").alias("top_product_purchases")))


PURCHASE_SUMMARY_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
buys AS (SELECT * FROM current_tx WHERE quantity > 0),
top AS (SELECT product_id, count(*) AS n FROM buys GROUP BY product_id ORDER BY n DESC, product_id LIMIT 1)
SELECT (SELECT count(*) FROM buys) AS purchases,
       (SELECT count(DISTINCT user_id) FROM buys) AS unique_users,
       CAST(coalesce((SELECT sum(CAST(amount AS DECIMAL(38,2))) FROM buys), 0) AS DECIMAL(38,2)) AS revenue,
       (SELECT product_id FROM top) AS top_product,
       coalesce((SELECT n FROM top), 0) AS top_product_purchases
"""


def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw feed row once; corrections are distinct rows and stay."""
    return read_table(spark, data_dir, "transactions", TRANSACTION_COLUMNS).distinct()


DISTINCT_TRANSACTIONS_SQL = "SELECT DISTINCT transaction_id, user_id, product_id, quantity, amount, ts, ingested_at FROM transactions"


def largest_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty largest current purchases by amount, ties to the smaller id."""
    cur = current_transactions(spark, data_dir, ["transaction_id", "user_id", "amount"]).where("amount IS NOT NULL")
    top = cur.orderBy(F.col("amount").desc(), F.col("transaction_id").asc()).limit(20)
    # 20 rows: ranking them in one task is bounded work.
    w = Window.orderBy(F.col("amount").desc(), F.col("transaction_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "transaction_id", "user_id", "amount")


LARGEST_PURCHASES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY amount DESC, transaction_id) AS INTEGER) AS rank, transaction_id, user_id, amount
FROM current_tx WHERE amount IS NOT NULL
ORDER BY amount DESC, transaction_id LIMIT 20
"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest and the ten with the lowest revenue."""
    cur = current_transactions(spark, data_dir, ["product_id", "amount"]).where("amount IS NOT NULL")
    revenue = cur.groupBy("product_id").agg(money_sum().alias("revenue"))
    top = top_n_per_group(revenue.withColumn("end", F.lit("top")), ["end"],
                          [F.col("revenue").desc(), F.col("product_id").asc()], 10)
    bottom = top_n_per_group(revenue.withColumn("end", F.lit("bottom")), ["end"],
                             [F.col("revenue").asc(), F.col("product_id").asc()], 10)
    titles = read_table(spark, data_dir, "products", ["product_id", "title"])
    return (top.unionByName(bottom).join(titles, "product_id", "left")
            .select("end", F.col("rank").cast("int").alias("rank"), "product_id", "title", "revenue"))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
rev AS (SELECT product_id, CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue
        FROM current_tx WHERE amount IS NOT NULL GROUP BY product_id),
ranked AS (
  SELECT 'top' AS "end", CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue FROM rev
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY revenue ASC, product_id) AS INTEGER), product_id, revenue FROM rev)
SELECT r."end", r.rank, r.product_id, p.title, r.revenue
FROM ranked r LEFT JOIN products p USING (product_id) WHERE r.rank <= 10
"""


# ---------------------------------------------------------------- joins to dimensions

def product_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: current rows, distinct buyer locations and rows of unknown users.

    Rows are first reduced to one per (product, user) with a count, so that a
    heavy user adds one row per product to the join with the shopper master.
    """
    cur = current_transactions(spark, data_dir, ["product_id", "user_id"])
    per_buyer = cur.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "location_id"]).select(
        "user_id", clean_location().alias("location"), F.lit(True).alias("known"))
    joined = per_buyer.join(shoppers, "user_id", "left")
    return joined.groupBy("product_id").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.count_distinct("location").alias("locations"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("unmatched"))


PRODUCT_LOCATION_COUNTS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
s AS (SELECT user_id, nullif(upper(trim(location_id)), '') AS location FROM shoppers)
SELECT t.product_id, count(*) AS transactions, count(DISTINCT s.location) AS locations,
       count(*) FILTER (WHERE s.user_id IS NULL) AS unmatched
FROM current_tx t LEFT JOIN s ON t.user_id = s.user_id
GROUP BY t.product_id
"""


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and distinct buyers per catalogue category."""
    cur = current_transactions(spark, data_dir, ["user_id", "product_id", "quantity", "amount", "ts"])
    joined = cur.join(products_dim(spark, data_dir), "product_id", "left")
    return (joined.withColumn("month", F.trunc(F.to_date("ts"), "month"))
            .groupBy("category", "month")
            .agg(money_sum().alias("revenue"), F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("user_id").alias("buyers")))


REVENUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT lower(trim(p.category)) AS category,
       CAST(date_trunc('month', CAST(timezone('UTC', t.ts) AS DATE)) AS DATE) AS month,
       CAST(sum(CAST(t.amount AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(t.quantity) AS BIGINT) AS units, count(DISTINCT t.user_id) AS buyers
FROM current_tx t LEFT JOIN products p USING (product_id)
GROUP BY 1, 2
"""


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC purchase day: rows, exact total and mean amount."""
    cur = current_transactions(spark, data_dir, ["amount", "ts"])
    return (cur.groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("total"),
                 F.avg("amount").alias("mean")))


DAILY_SALES_TOTALS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows,
       CAST(coalesce(sum(CAST(amount AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS total,
       avg(amount) AS mean
FROM current_tx GROUP BY 1
"""


def shopper_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known shopper: purchases, returns, spend, first/last purchase, products.

    Aggregating per user before the join means the join moves one row per user
    on each side, however skewed the feed is.
    """
    cur = current_transactions(spark, data_dir, ["user_id", "product_id", "quantity", "amount", "ts"])
    per_user = cur.groupBy("user_id").agg(
        F.count_if(F.col("quantity") > 0).alias("purchases"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.coalesce(money_sum(), F.lit(0).cast(MONEY)).alias("spend"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("product_id").alias("products"))
    shoppers = read_table(spark, data_dir, "shoppers", ["user_id", "age", "location_id"]).select(
        "user_id", "age", F.upper(F.trim("location_id")).alias("location_id"))
    return per_user.join(shoppers, "user_id").select(
        "user_id", "age", "location_id", "purchases", "returns", "spend", "first_ts", "last_ts", "products")


SHOPPER_LIFETIME_VALUE_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT t.user_id, s.age, upper(trim(s.location_id)) AS location_id,
       count(*) FILTER (WHERE t.quantity > 0) AS purchases,
       count(*) FILTER (WHERE t.quantity < 0) AS returns,
       CAST(coalesce(sum(CAST(t.amount AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS spend,
       min(t.ts) AS first_ts, max(t.ts) AS last_ts, count(DISTINCT t.product_id) AS products
FROM current_tx t JOIN shoppers s USING (user_id)
GROUP BY t.user_id, s.age, upper(trim(s.location_id))
"""


# ---------------------------------------------------------------- statistics over amounts

def remove_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current purchases whose amount lies within three population deviations."""
    cur = current_transactions(spark, data_dir).where("amount IS NOT NULL")
    return remove_outliers(cur, "amount", 3.0)


REMOVE_AMOUNT_OUTLIERS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
c AS (SELECT * FROM current_tx WHERE amount IS NOT NULL),
s AS (SELECT avg(amount) AS m, stddev_pop(amount) AS sd FROM c)
SELECT c.transaction_id, c.user_id, c.product_id, c.quantity, c.amount, c.ts, c.ingested_at
FROM c, s WHERE abs(c.amount - s.m) < 3 * s.sd
"""


def amount_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: count, mean, population variance and deviation, min and max amount."""
    cur = current_transactions(spark, data_dir, ["product_id", "amount"])
    joined = cur.join(products_dim(spark, data_dir), "product_id", "left")
    return joined.groupBy("category").agg(
        F.count("amount").alias("n"), F.avg("amount").alias("mean"),
        F.var_pop("amount").alias("var_pop"), F.stddev_pop("amount").alias("stddev_pop"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"))


AMOUNT_SUMMARY_STATS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT lower(trim(p.category)) AS category, count(t.amount) AS n, avg(t.amount) AS mean,
       var_pop(t.amount) AS var_pop, stddev_pop(t.amount) AS stddev_pop,
       min(t.amount) AS min_amount, max(t.amount) AS max_amount
FROM current_tx t LEFT JOIN products p USING (product_id)
GROUP BY 1
"""


# ---------------------------------------------------------------- ordered series

def user_purchase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free global index from 0 over current purchases in (ts, id) order."""
    cur = current_transactions(spark, data_dir, ["transaction_id", "ts"])
    return with_row_index(cur, ["ts", "transaction_id"], name="idx").select("idx", "transaction_id", "ts")


USER_PURCHASE_INDEX_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY ts, transaction_id) - 1 AS BIGINT) AS idx, transaction_id, ts FROM current_tx
"""


def transaction_series_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, the time-ordered (ts, amount) list of purchases.

    ``collect_list`` of a sortable struct is combined map-side; the sort key
    (ts, transaction_id) travels in the struct and is dropped after sorting.
    """
    cur = current_transactions(spark, data_dir, ["transaction_id", "user_id", "quantity", "amount", "ts"]).where("quantity > 0")
    grouped = cur.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("ts", "transaction_id", "amount"))).alias("_s"))
    return grouped.select(
        "user_id", F.size("_s").cast("bigint").alias("purchases"),
        F.transform("_s", lambda x: F.struct(x["ts"].alias("ts"), x["amount"].alias("amount"))).alias("series"))


def _purchase_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category of each purchase, as the state its shopper is in then."""
    cur = current_transactions(spark, data_dir, ["transaction_id", "user_id", "product_id", "quantity", "ts"]).where("quantity > 0")
    return (cur.join(products_dim(spark, data_dir), "product_id")
            .where(F.col("category").isNotNull())
            .select("user_id", "ts", "transaction_id", F.col("category").alias("state")))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markov transition counts and probabilities between consecutive purchase categories."""
    states = _purchase_states(spark, data_dir)
    pairs = adjacent_pairs(states, "user_id", ["ts", "transaction_id"], "state", "from_state", "to_state")
    counts = pairs.groupBy("from_state", "to_state").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("from_state"))
    return counts.select("from_state", "to_state", "count", (F.col("count") / total).alias("probability"))


CATEGORY_TRANSITIONS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
s AS (SELECT t.user_id, t.ts, t.transaction_id, lower(trim(p.category)) AS state
      FROM current_tx t JOIN products p USING (product_id)
      WHERE t.quantity > 0 AND p.category IS NOT NULL),
pairs AS (SELECT state AS from_state,
                 lead(state) OVER (PARTITION BY user_id ORDER BY ts, transaction_id) AS to_state FROM s),
c AS (SELECT from_state, to_state, count(*) AS count FROM pairs WHERE to_state IS NOT NULL GROUP BY 1, 2)
SELECT from_state, to_state, count, count / sum(count) OVER (PARTITION BY from_state) AS probability FROM c
"""


def predict_next_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper the category bought last, and the one that most often follows it over all shoppers.

    Ties go to the smaller name; both predictions are null where nothing ever followed."""
    last = (_purchase_states(spark, data_dir).groupBy("user_id")
            .agg(F.max(F.struct("ts", "transaction_id", "state"))["state"].alias("last_category")))
    best = category_transitions(spark, data_dir).groupBy(F.col("from_state").alias("last_category")).agg(
        F.min(F.struct(-F.col("count"), "to_state", "probability")).alias("next"))
    return last.join(best, "last_category", "left").select(
        "user_id", "last_category", F.col("next.to_state").alias("next_category"), F.col("next.probability").alias("probability"))


PREDICT_NEXT_CATEGORY_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
s AS (SELECT t.user_id, t.ts, t.transaction_id, lower(trim(p.category)) AS state
      FROM current_tx t JOIN products p USING (product_id)
      WHERE t.quantity > 0 AND p.category IS NOT NULL),
n AS (SELECT *, lead(state) OVER (PARTITION BY user_id ORDER BY ts, transaction_id) AS next FROM s),
c AS (SELECT state, next, count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share FROM n WHERE next IS NOT NULL GROUP BY 1, 2),
b AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY state ORDER BY count DESC, next) = 1)
SELECT n.user_id, n.state AS last_category, b.next AS next_category, b.share AS probability
FROM n LEFT JOIN b USING (state) WHERE n.next IS NULL
"""


def rows_of_shared_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """All purchases and all ratings of the users who have both, one row each."""
    bought = current_transactions(spark, data_dir, ["user_id", "product_id", "amount", "ts"]).select(
        "user_id", F.lit("purchase").alias("side"), "product_id", F.col("amount").alias("value"), F.col("ts").alias("at"))
    rated = read_table(spark, data_dir, "ratings", ["user_id", "product_id", "rating", "rated_at"]).select(
        "user_id", F.lit("rating").alias("side"), "product_id", F.col("rating").alias("value"), F.col("rated_at").alias("at"))
    return intersect_by_key(bought, rated, "user_id")


ROWS_OF_SHARED_USERS_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT user_id, 'purchase' AS side, product_id, amount AS value, ts AS at FROM current_tx SEMI JOIN ratings USING (user_id)
UNION ALL
SELECT user_id, 'rating', product_id, rating, rated_at FROM ratings SEMI JOIN current_tx USING (user_id)
"""


def merge_category_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper, monthly category-to-units maps merged by adding equal keys.

    Monthly maps are built and merged as long (user, category, units) rows,
    which aggregate map-side; only the final map per user is assembled.
    """
    cur = current_transactions(spark, data_dir, ["user_id", "product_id", "quantity", "ts"])
    joined = cur.join(products_dim(spark, data_dir), "product_id").where(F.col("category").isNotNull())
    monthly = joined.groupBy("user_id", F.trunc(F.to_date("ts"), "month").alias("month"), "category").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    merged = monthly.groupBy("user_id", "category").agg(F.sum("units").cast("bigint").alias("units"))
    return merged.groupBy("user_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "units")))).alias("units"))


# ---------------------------------------------------------------- catalogue

def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products per category exactly as stored; null is one group."""
    return read_table(spark, data_dir, "products", ["category"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("products"))


COUNT_BY_CATEGORY_SQL = "SELECT category, count(*) AS products FROM products GROUP BY category"


def dummy_encode_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category as 0/1 indicators, one per level except the last (reference) level.

    The level list is a distinct over the catalogue column; it is attached as
    one sorted array row through a broadcast join.
    """
    products = products_dim(spark, data_dir, ["product_id", "category"])
    levels = products.where(F.col("category").isNotNull()).agg(
        F.array_sort(F.collect_set("category")).alias("_levels"))
    with_levels = attach_one_row(products, levels)
    non_ref = F.slice("_levels", 1, F.greatest(F.size("_levels") - 1, F.lit(0)))
    indicators = F.when(F.col("category").isNull(), F.lit(None)).otherwise(
        F.transform(non_ref, lambda lvl: F.when(lvl == F.col("category"), 1).otherwise(0)))
    return with_levels.select("product_id", "category", indicators.cast("array<int>").alias("indicators"))


def rated_and_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup of current purchases and all ratings per user, with the both-sides flag."""
    from sparkworks.operators.relational import cogroup_lists
    bought = current_transactions(spark, data_dir, ["user_id", "product_id"])
    rated = read_table(spark, data_dir, "ratings", ["user_id", "product_id"])
    grouped = cogroup_lists(bought, rated, "user_id", "product_id", "product_id", "bought", "rated")
    return grouped.withColumn("in_both", (F.size("bought") > 0) & (F.size("rated") > 0))


def write_partitioned_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current transactions as Parquet partitioned by UTC (year, month); read March 2025 back."""
    from sparkworks.session import work_path
    from sparkworks.sources.files import read_parquet, write_partitioned
    cur = current_transactions(spark, data_dir).withColumns(
        {"year": F.year("ts"), "month": F.month("ts")})
    path = work_path(spark, "transactions-by-month")
    write_partitioned(cur, path, ["year", "month"])
    back = read_parquet(spark, path).where((F.col("year") == 2025) & (F.col("month") == 3))
    return back.select(*TRANSACTION_COLUMNS, F.col("year").cast("int").alias("year"),
                       F.col("month").cast("int").alias("month"))


WRITE_PARTITIONED_BY_MONTH_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE}
SELECT *, CAST(year(timezone('UTC', ts)) AS INTEGER) AS year, CAST(month(timezone('UTC', ts)) AS INTEGER) AS month
FROM current_tx WHERE year(timezone('UTC', ts)) = 2025 AND month(timezone('UTC', ts)) = 3
"""


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of purchase, the sales total as known at its midnight and as known now.

    A version of a transaction was valid from its arrival until the next version arrived, so both states
    come from one pass: no state is built day by day.  ``late`` counts transactions that had not
    arrived by midnight, ``corrected`` those that had, in another version than today's."""
    feed = read_table(spark, data_dir, "transactions", ["transaction_id", "amount", "ts", "ingested_at"])
    versions = feed.dropDuplicates(["transaction_id", "ingested_at"])
    day = F.to_date("ts")
    midnight = F.date_add(day, 1).cast("timestamp")
    replaced = F.lead("ingested_at").over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    states = versions.select("transaction_id", day.alias("day"), "amount", "ingested_at", midnight.alias("midnight"),
                             replaced.alias("replaced"))
    now = F.col("replaced").isNull()
    then = (F.col("ingested_at") < F.col("midnight")) & (now | (F.col("replaced") >= F.col("midnight")))
    part = lambda state: F.sum(F.when(F.col(state), F.col("amount").cast("decimal(28,10)")))
    known = states.where("day is not null").withColumns({"now": now, "then": then}).groupBy("day", "transaction_id").agg(
        part("then").alias("reported"), part("now").alias("restated"),
        F.max(F.when(F.col("then"), F.col("ingested_at"))).alias("first"),
        F.max(F.when(F.col("now"), F.col("ingested_at"))).alias("last"))
    total = lambda c: F.coalesce(F.sum(c).cast(MONEY), F.lit(0).cast(MONEY)).alias(c)
    return known.groupBy("day").agg(
        total("reported"), total("restated"),
        F.count_if(F.col("first").isNull() & F.col("last").isNotNull()).alias("late"),
        F.count_if(F.col("first") != F.col("last")).alias("corrected"))


SALES_RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT transaction_id, amount, CAST(ts AS DATE) AS day, ingested_at FROM transactions),
days AS (SELECT DISTINCT day FROM v WHERE day IS NOT NULL),
early AS (
  SELECT d.day AS seen_on, v.* FROM days d JOIN v ON v.ingested_at < CAST(d.day + 1 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY d.day, v.transaction_id ORDER BY v.ingested_at DESC) = 1),
e AS (SELECT * FROM early WHERE seen_on = day),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1),
b AS (SELECT coalesce(e.day, l.day) AS day, e.amount AS a, l.amount AS z, e.ingested_at AS ea, l.ingested_at AS la
      FROM e FULL JOIN l ON e.transaction_id = l.transaction_id AND e.day = l.day)
SELECT day, CAST(coalesce(sum(CAST(a AS DECIMAL(28,10))), 0) AS DECIMAL(38,2)) AS reported,
       CAST(coalesce(sum(CAST(z AS DECIMAL(28,10))), 0) AS DECIMAL(38,2)) AS restated,
       count(*) FILTER (WHERE ea IS NULL AND la IS NOT NULL) AS late, count(*) FILTER (WHERE ea <> la) AS corrected
FROM days LEFT JOIN b USING (day) GROUP BY day
"""


TRAITS = ["category", "brand", "location", "quantity"]


def unusual_purchases(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` purchases whose traits are shared by the fewest others.

    A purchase scores the mean, over product category, brand, buyer's location and quantity, of the
    number of purchases with the same value; a missing value counts like any other.  Purchases are
    first counted by their traits, so a frequent value is one row per combination when it is summed."""
    buys = current_transactions(spark, data_dir, ["transaction_id", "user_id", "product_id", "quantity"]).where("quantity > 0")
    homes = read_table(spark, data_dir, "shoppers", ["user_id", "location_id"]).select("user_id", clean_location().alias("location"))
    goods = products_dim(spark, data_dir, ["product_id", "category", "brand"])
    traits = written(buys.join(goods, "product_id", "left").join(homes, "user_id", "left").select("transaction_id", *TRAITS), "traits")
    combined = traits.groupBy(*TRAITS).agg(F.count("*").alias("purchases"))
    scored = traits
    for trait in TRAITS:
        shared = combined.groupBy(F.col(trait).alias("value")).agg(F.sum("purchases").alias(f"{trait}_shared"))
        scored = scored.join(shared, F.col(trait).eqNullSafe(F.col("value"))).drop("value")
    score = sum((F.col(f"{t}_shared") for t in TRAITS), F.lit(0)) / len(TRAITS)
    rarest = scored.select("transaction_id", score.alias("score")).orderBy("score", "transaction_id").limit(n)
    return rarest.select(F.row_number().over(Window.orderBy("score", "transaction_id")).alias("rank"), "transaction_id", "score")


UNUSUAL_PURCHASES_SQL = f"""
WITH {CURRENT_TRANSACTIONS_CTE},
t AS (SELECT transaction_id, lower(trim(category)) AS category, brand, nullif(upper(trim(location_id)), '') AS location, quantity
      FROM current_tx LEFT JOIN products USING (product_id) LEFT JOIN shoppers USING (user_id) WHERE quantity > 0),
s AS (SELECT transaction_id, (count(*) OVER (PARTITION BY category) + count(*) OVER (PARTITION BY brand)
                              + count(*) OVER (PARTITION BY location) + count(*) OVER (PARTITION BY quantity)) / 4 AS score FROM t)
SELECT CAST(row_number() OVER (ORDER BY score, transaction_id) AS INTEGER) AS rank, transaction_id, score
FROM s ORDER BY score, transaction_id LIMIT 10
"""
