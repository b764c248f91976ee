"""Access-log parsing: Apache combined-format lines into typed request rows.

Parsing is one regular expression evaluated by Spark's JVM regex engine per
line (``regexp_extract``), so it stays inside whole-stage code generation.
A line that does not match, or whose timestamp does not parse, is invalid
and goes to the quarantine unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The combined log format: ip, identity, user, [time], "method path protocol",
# status, bytes, then optionally "referrer" "agent".
COMBINED_LOG_PATTERN = (
    r'^(\S+) (\S+) (\S+) \[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] '
    r'"(\S+) (\S+) (\S+)" (\d{3}) (\d+|-)(?: "([^"]*)" "([^"]*)")?$'
)
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
_SEP, _ESCAPE = "\u0001", "\u0002"  # where a line holds these itself, they are written as _ESCAPE and a letter meanwhile
_FIELD_TEMPLATE = _SEP.join(f"${i}" for i in range(1, 12))
PARSED_COLUMNS = ["source", "ip", "user", "ts", "method", "path", "query", "status", "bytes", "referrer", "agent"]


def _dash_null(c: Column) -> Column:
    return F.when((c == "-") | (c == ""), None).otherwise(c)


def search_query(path: Column) -> Column:
    """Decoded value of the first ``q=`` parameter of a request path; null if absent.

    ``+`` becomes a space and percent-escapes are decoded as UTF-8; a value
    with a broken escape decodes to null rather than failing the job.
    """
    raw = F.regexp_extract(path, r"[?&]q=([^&#]*)", 1)
    return F.when(path.rlike(r"[?&]q="), F.try_url_decode(raw))


def parse_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Attach ``_valid`` and the parsed fields to every line.

    The pattern is evaluated once per line: a matching line is rewritten into
    its eleven fields joined by a control character and split into an array;
    a line that does not match stays whole and yields a one-element array.
    Callers split on ``_valid``: :func:`parsed_requests` keeps valid lines,
    :func:`quarantine` the others.
    """
    value = F.col(line)
    # The split fields and the parsed time are produced by one-row generators,
    # so the regular expression and the time parse run once per line: a
    # filter on validity cannot be pushed below a generator and re-evaluate
    # them, and every output column reads the generated values.
    marked = value.contains(_SEP) | value.contains(_ESCAPE)
    escaped = F.replace(F.replace(value, F.lit(_ESCAPE), F.lit(_ESCAPE + "b")), F.lit(_SEP), F.lit(_ESCAPE + "a"))
    fields = F.split(F.regexp_replace(F.when(marked, escaped).otherwise(value), COMBINED_LOG_PATTERN, _FIELD_TEMPLATE), _SEP)
    restored = F.transform(fields, lambda f: F.replace(F.replace(f, F.lit(_ESCAPE + "a"), F.lit(_SEP)), F.lit(_ESCAPE + "b"), F.lit(_ESCAPE)))
    step1 = df.select("*", F.explode(F.array(
        F.when(F.size(fields) == 11, F.when(marked, restored).otherwise(fields)))).alias("_f"))

    def field(i: int) -> Column:
        return F.get(F.col("_f"), i - 1)

    step2 = step1.select("*", F.explode(F.array(F.try_to_timestamp(field(4), F.lit(LOG_TIME_FORMAT)))).alias("_ts"))
    path = field(6)
    bytes_text = field(9)
    return step2.select(
        *df.columns,
        (F.col("_f").isNotNull() & F.col("_ts").isNotNull()
         & ((bytes_text == "-") | bytes_text.try_cast("bigint").isNotNull())).alias("_valid"),
        field(1).alias("ip"),
        _dash_null(field(3)).alias("user"),
        F.col("_ts").alias("ts"),
        field(5).alias("method"),
        path.alias("path"),
        search_query(path).alias("query"),
        field(8).cast("int").alias("status"),
        bytes_text.try_cast("bigint").alias("bytes"),
        _dash_null(field(10)).alias("referrer"),
        _dash_null(field(11)).alias("agent"),
    )


def parsed_requests(weblog: DataFrame) -> DataFrame:
    """Valid lines as typed request rows (repeats kept)."""
    return parse_lines(weblog).where("_valid").select(*PARSED_COLUMNS)


def quarantine(weblog: DataFrame) -> DataFrame:
    """Lines that do not parse, whole, with their source."""
    return parse_lines(weblog).where(~F.col("_valid")).select("source", "line")
