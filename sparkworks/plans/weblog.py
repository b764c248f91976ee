"""Web access-log jobs: parsing with quarantine, traffic reports and log utilities."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.operators.relational import attach_one_row
from sparkworks.session import work_path
from sparkworks.sources.tables import read_table
from sparkworks.sources.weblog import COMBINED_LOG_PATTERN, PARSED_COLUMNS, parse_lines, parsed_requests

log = logging.getLogger(__name__)

# DuckDB text of the same parse, for checking the Spark jobs.
PARSED_WEBLOG_CTE = f"""
m AS (
  SELECT source, line,
         regexp_matches(line, '{COMBINED_LOG_PATTERN}') AS ok,
         regexp_extract(line, '{COMBINED_LOG_PATTERN}',
                        ['ip', 'ident', 'usr', 'raw', 'method', 'path', 'proto', 'status', 'bytes', 'referrer', 'agent']) AS f
  FROM weblog),
requests AS (
  SELECT source, f.ip AS ip, nullif(f.usr, '-') AS "user",
         try_strptime(f.raw, '%d/%b/%Y:%H:%M:%S %z') AS ts, f.method AS method, f.path AS path,
         CASE WHEN regexp_matches(f.path, '[?&]q=')
              THEN url_decode(replace(regexp_extract(f.path, '[?&]q=([^&#]*)', 1), '+', ' ')) END AS query,
         TRY_CAST(f.status AS INTEGER) AS status,
         TRY_CAST(f.bytes AS BIGINT) AS bytes,
         CASE WHEN f.referrer IN ('-', '') THEN NULL ELSE f.referrer END AS referrer,
         CASE WHEN f.agent IN ('-', '') THEN NULL ELSE f.agent END AS agent
  FROM m WHERE ok AND try_strptime(f.raw, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL)"""


def _weblog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weblog", ["source", "line"])


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line once and write requests and quarantine as one partitioned table.

    Valid and invalid lines go to the ``kind=request`` and ``kind=quarantine``
    partitions of the same write, so the raw log is scanned once; the
    requests partition is read back (partition pruning skips the rest).
    """
    path = work_path(spark, "access-log")
    parsed = parse_lines(_weblog(spark, data_dir)).withColumn(
        "kind", F.when(F.col("_valid"), "request").otherwise("quarantine"))
    (parsed.select("kind", "line", *PARSED_COLUMNS)
     .write.mode("error").partitionBy("kind").parquet(path))
    return spark.read.parquet(path).where(F.col("kind") == "request").select(*PARSED_COLUMNS)


PARSE_ACCESS_LOG_SQL = f"WITH {PARSED_WEBLOG_CTE} SELECT * FROM requests"


def log_query_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per (ip, user, query); anonymous users share one all-null key."""
    req = parsed_requests(_weblog(spark, data_dir))
    anonymous = F.col("user").isNull()
    keyed = req.select(
        F.when(anonymous, None).otherwise(F.col("ip")).alias("ip"),
        F.col("user"),
        F.when(anonymous, None).otherwise(F.col("query")).alias("query"),
        F.coalesce("bytes", F.lit(0)).alias("bytes"))
    return keyed.groupBy("ip", "user", "query").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))


LOG_QUERY_STATS_SQL = f"""
WITH {PARSED_WEBLOG_CTE}
SELECT CASE WHEN "user" IS NULL THEN NULL ELSE ip END AS ip, "user",
       CASE WHEN "user" IS NULL THEN NULL ELSE query END AS query,
       count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes
FROM requests GROUP BY 1, 2, 3
"""


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests, server errors, not-found, bytes and distinct client IPs per server."""
    req = parsed_requests(_weblog(spark, data_dir))
    return req.groupBy("source", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") >= 500).alias("errors"),
        F.count_if(F.col("status") == 404).alias("not_found"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_distinct("ip").alias("distinct_ips"))


STATUS_BY_HOUR_SQL = f"""
WITH {PARSED_WEBLOG_CTE}
SELECT source, date_trunc('hour', ts) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status >= 500) AS errors, count(*) FILTER (WHERE status = 404) AS not_found,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, count(DISTINCT ip) AS distinct_ips
FROM requests GROUP BY 1, 2
"""


def mean_bytes_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines and mean response size per server (each server's lines form one file)."""
    req = parsed_requests(_weblog(spark, data_dir))
    return req.groupBy("source").agg(F.count(F.lit(1)).alias("lines"), F.avg("bytes").alias("mean_bytes"))


MEAN_BYTES_PER_FILE_SQL = f"WITH {PARSED_WEBLOG_CTE} SELECT source, count(*) AS lines, avg(bytes) AS mean_bytes FROM requests GROUP BY source"


def load_log_with_error_budget(spark: SparkSession, data_dir: str, ratio: float = 0.1) -> DataFrame:
    """Bytes and requests per status, published only if bad lines stay under ``ratio`` of good ones.

    One scan of the log aggregates per (valid, status); that small table is
    materialised in the shared folder, the good and bad line counts are read
    from it, and the per-status result is published only when the budget holds.
    The returned frame is empty otherwise.
    """
    parsed = parse_lines(_weblog(spark, data_dir)).select("_valid", "status", "bytes")
    summary_path = work_path(spark, "log-budget")
    (parsed.groupBy("_valid", "status")
     .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))
     .write.mode("error").parquet(summary_path))
    summary = spark.read.parquet(summary_path)
    counts = summary.agg(F.coalesce(F.sum(F.when(F.col("_valid"), F.col("requests"))), F.lit(0)).alias("good"),
                         F.coalesce(F.sum(F.when(~F.col("_valid"), F.col("requests"))), F.lit(0)).alias("bad")).first()
    log.info("access log: %d good lines, %d bad lines", counts["good"], counts["bad"])
    per_status = summary.where("_valid").select("status", "requests", "bytes")
    if counts["bad"] < ratio * counts["good"]:
        path = work_path(spark, "status-bytes")
        per_status.write.mode("error").parquet(path)
        return spark.read.parquet(path)
    return per_status.where(F.lit(False))


LOAD_LOG_WITH_ERROR_BUDGET_SQL = f"""
WITH {PARSED_WEBLOG_CTE},
c AS (SELECT count(*) FILTER (WHERE ok AND try_strptime(f.raw, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL) AS good,
             count(*) AS total FROM m)
SELECT status, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM requests, c WHERE (c.total - c.good) < 0.1 * c.good GROUP BY status
"""


def audit_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose count of single-space-separated fields differs from the most common count."""
    counted = _weblog(spark, data_dir).select(
        "source", "line", F.size(F.split("line", " ", -1)).cast("int").alias("fields"))
    modes = (counted.groupBy("fields").agg(F.count(F.lit(1)).alias("_n"))
             .orderBy(F.col("_n").desc(), F.col("fields").asc()).limit(1)
             .select(F.col("fields").alias("_expected")))
    return attach_one_row(counted, modes).where(F.col("fields") != F.col("_expected")).select("source", "line", "fields")


AUDIT_LOG_FIELDS_SQL = """
WITH c AS (SELECT source, line, CAST(len(string_split(line, ' ')) AS INTEGER) AS fields FROM weblog),
mode AS (SELECT fields FROM c GROUP BY fields ORDER BY count(*) DESC, fields LIMIT 1)
SELECT source, line, c.fields FROM c WHERE c.fields <> (SELECT fields FROM mode)
"""


def grep_log_lines(spark: SparkSession, data_dir: str, a: str = " 404 ", b: str = "examplebot") -> DataFrame:
    """Lines containing ``a``, then lines containing ``b``: a bag union of two substring filters."""
    log = _weblog(spark, data_dir)
    first = log.where(F.col("line").contains(a)).select(F.lit("a").alias("matched"), "source", "line")
    second = log.where(F.col("line").contains(b)).select(F.lit("b").alias("matched"), "source", "line")
    return first.unionByName(second)


GREP_LOG_LINES_SQL = """
SELECT 'a' AS matched, source, line FROM weblog WHERE contains(line, ' 404 ')
UNION ALL
SELECT 'b', source, line FROM weblog WHERE contains(line, 'examplebot')
"""


def log_time_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracketed log time parsed, converted to and from epoch milliseconds, and stamped."""
    from sparkworks.functions.scalar import log_time_columns
    return _weblog(spark, data_dir).select(*log_time_columns(F.col("line")))


LOG_TIME_FUNCTIONS_SQL = """
WITH r AS (SELECT CASE WHEN regexp_matches(line, '\\[[^\\]]*\\]') THEN regexp_extract(line, '\\[([^\\]]*)\\]', 1) END AS raw
           FROM weblog),
t AS (SELECT raw, try_strptime(raw, '%d/%b/%Y:%H:%M:%S %z') AS ts FROM r)
SELECT raw, ts, epoch_ms(ts) AS epoch_ms, make_timestamp(epoch_ms(ts) * 1000) AS back,
       strftime(timezone('UTC', ts), '%Y%m%d%H%M%S') AS stamp FROM t
"""


def query_terms_udtf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms of each request, emitted by a Python table function in a lateral join."""
    from sparkworks.functions.udfs import register_query_terms
    req = parsed_requests(_weblog(spark, data_dir)).where(F.col("query").isNotNull()).select("ip", "ts", "query")
    register_query_terms(spark)
    view = f"requests_{abs(hash(data_dir))}"
    req.createOrReplaceTempView(view)
    return spark.sql(f"SELECT r.ip, r.ts, t.pos, t.term FROM {view} r, LATERAL query_terms(r.query) t")


QUERY_TERMS_UDTF_SQL = f"""
WITH {PARSED_WEBLOG_CTE},
q AS (SELECT ip, ts, list_filter(string_split(query, ' '), lambda x: x <> '') AS terms FROM requests WHERE query IS NOT NULL)
SELECT ip, ts, CAST(i - 1 AS INTEGER) AS pos, terms[i] AS term FROM q, range(1, len(terms) + 1) AS r(i)
"""


def compact_log_files(spark: SparkSession, data_dir: str, target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Rewrite the log into files of about ``target_bytes`` each; rows unchanged."""
    from sparkworks.sources.files import compact_files
    log = _weblog(spark, data_dir)
    path = work_path(spark, "compacted-log")
    # Stored size of the input files, listed without reading their contents
    # (the binary-file source only reads bytes when the content column is used).
    stored = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
              .load(f"{data_dir.rstrip('/')}/weblog.parquet").agg(F.sum("length")).first()[0] or 0)
    compact_files(log, path, target_bytes, int(stored))
    return spark.read.parquet(path).select("source", "line")


COMPACT_LOG_FILES_SQL = "SELECT source, line FROM weblog"


def sessionize_weblog(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Sessions of each client IP: requests with no more than ``minutes`` between one and the next.

    Requests of one ``minutes``-long stretch of the clock always share a session, so they are summed up
    first; a crawler then has a few rows a day to put in order, not one per request."""
    gap = minutes * 60
    second = F.unix_timestamp("ts")
    stretches = parsed_requests(_weblog(spark, data_dir)).groupBy("ip", F.floor(second / gap).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    own = Window.partitionBy("ip").orderBy("stretch")
    apart = F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(own)) > gap
    return (stretches.withColumn("starts", F.coalesce(apart, F.lit(False)).cast("int"))
            .withColumn("session", F.sum("starts").over(own)).groupBy("ip", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("requests").alias("requests"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
            .select("ip", "session_start", "session_end", "requests", "bytes",
                    (F.unix_timestamp("session_end") - F.unix_timestamp("session_start")).alias("duration_s")))


SESSIONIZE_WEBLOG_SQL = f"""
WITH {PARSED_WEBLOG_CTE},
g AS (SELECT ip, ts, bytes, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip ORDER BY ts)) > 1800, FALSE) AS starts FROM requests),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY ip ORDER BY ts) AS session FROM g)
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_s
FROM n GROUP BY ip, session
"""
