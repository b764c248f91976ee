"""Personal data in texts: fixed patterns, and identifiers that their surroundings give away.

E-mail and IP addresses, card and phone numbers are found by pattern.  They are the seeds of a
bootstrap: the word before a seed, the word after it (or the edge of the text) and the seed's shape
are patterns, and other words with digits (or an @) that share some of them may be identifiers too.
Patterns and values form a graph.  A pattern is as good as the average of its values, a value as good
as the average of its patterns, where patterns seen at many places weigh more; after a few rounds,
well-supported values are reported as well.
Everything is built from DataFrame functions; only surroundings travel, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.llm.decontamination import given
from sparkworks.session import written

ROUNDS = 3
HALF_WEIGHT = 5         # other places at which a pattern has half of its full weight
LEAST_SCORE = 0.75      # of a value, from which it is reported
GROUP = 128             # matches of a text that are numbered together
PAGE = 2048
AROUND = 64             # characters before and after an identifier that are read for its neighbours

# The look-behinds only stop a search from starting inside a run of characters that it has already
# tried as a whole, and possessive repeats from trying shorter ones; neither changes what is found.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OTHER = r"(?:\G|(?<!\S))(?:[0-9]{4}(?:\x20[0-9]{4,6}){2,3}(?!\S)|[^\s0-9@]*+[0-9@]\S*+)"   # a number in groups is one word
KINDS = ("email", "ip", "card", "phone")
FOUND = "identifier"    # the kind of discovered spans

_SPAN = "struct<start:int,stop:int,value:string>"


def _running(values: Column, start: Column) -> Column:
    """The running sums of an array, beginning with ``start`` itself."""
    return F.aggregate(values, F.array(start), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def spans_of(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as array of (start, stop, value), in code points.

    Starts are summed up within groups of matches and over the groups, so that no long array is built
    element by element."""
    def place(parts: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor((F.size(parts["hits"]) - 1) / GROUP).cast("int"))
        steps = F.transform(parts["hits"], lambda hit, i: F.length(F.get(parts["gaps"], i)) + F.length(hit))
        return given(F.struct(parts["hits"].alias("hits"), parts["gaps"].alias("gaps"), groups.alias("groups"), steps.alias("steps")), number)

    def number(parts: Column) -> Column:
        of_group = lambda g: F.slice(parts["steps"], g * GROUP + 1, F.lit(GROUP))
        total = F.transform(parts["groups"], lambda g: F.aggregate(of_group(g), F.lit(0), lambda a, b: a + b))
        ends = given(_running(total, F.lit(0)), lambda before: F.flatten(F.transform(
            parts["groups"], lambda g: F.slice(_running(of_group(g), F.get(before, g)), F.lit(2), F.lit(GROUP)))))
        return F.transform(F.arrays_zip(parts["hits"].alias("value"), ends.alias("stop")), lambda s: F.struct(
            (s["stop"] - F.length(s["value"])).alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))

    none = F.array().cast(f"array<{_SPAN}>")
    return given(F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"), F.split(text, pattern, -1).alias("gaps")),
                 lambda parts: F.when(F.size(parts["hits"]) > 0, place(parts)).otherwise(none))


def _passes_luhn(digits: Column) -> Column:
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: given(c.cast("int"), lambda d: F.when(i % 2 == 1, doubled(d)).otherwise(d)))
    return F.aggregate(values, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def _counts(value: Column, least: int, most: int) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(least, most)


def base_spans(text: Column) -> Column:
    """All pattern spans as array of (kind, start, stop, value), by kind and then place."""
    none = F.array().cast(f"array<{_SPAN}>")
    digits = text.rlike("[0-9]")
    octets = lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    found = (
        F.when(text.contains("@"), spans_of(text, _EMAIL)).otherwise(none),
        F.when(digits, F.filter(spans_of(text, _IP), lambda s: octets(s["value"]))).otherwise(none),
        F.when(digits, F.filter(spans_of(text, _CARD), lambda s: _counts(s["value"], 13, 19) & _passes_luhn(F.regexp_replace(s["value"], "[^0-9]", "")))).otherwise(none),
        F.when(text.contains("+"), F.filter(spans_of(text, _PHONE), lambda s: _counts(s["value"], 9, 15))).otherwise(none),
    )
    return F.concat(*(F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), *(s[f].alias(f) for f in ("start", "stop", "value"))))
                      for kind, spans in zip(KINDS, found)))


def _pages(text: Column) -> Column:
    """A text in pieces of ``PAGE`` characters, in which places are found without counting from its start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))


def _neighbours(pages: Column, span: Column) -> list[Column]:
    """The words before and after the one that holds a span, in lower case; empty at the ends of a text."""
    def read(start: Column, count: Column) -> Column:
        page = F.floor(start / PAGE).cast("int")
        return F.substring(F.concat(F.coalesce(F.get(pages, page), F.lit("")), F.coalesce(F.get(pages, page + 1), F.lit(""))), start % PAGE + 1, count)

    before = read(F.greatest(span["start"] - AROUND, F.lit(0)), F.least(span["start"], F.lit(AROUND)))
    after = read(span["stop"], F.lit(AROUND))
    return [F.lower(F.regexp_extract(before, r"(\S++)\s++\S*+$", 1)).alias("before"), F.lower(F.regexp_extract(after, r"^\S*+\s++(\S++)", 1)).alias("after")]


def _shape(value: Column) -> Column:
    """A value with 9 for each digit and a for each run of letters, without punctuation around it."""
    inner = F.regexp_replace(value, r"^[^\p{L}0-9]++|(?<![^\p{L}0-9])[^\p{L}0-9]++$", "")
    return F.regexp_replace(F.regexp_replace(inner, r"\p{L}++", "a"), "[0-9]", "9")


def find_spans(docs: DataFrame) -> DataFrame:
    """Per document the array ``base`` of pattern spans and ``others``, further words with digits or @.

    Each span has kind, start, stop and value; those of ``others`` have their neighbours as well."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select("doc_id", "text", base_spans(F.col("text")).alias("base"), F.when(F.col("text").rlike("[0-9@]"), _pages(F.col("text"))).alias("pages"))
    words = F.when(F.col("text").rlike("[0-9@]"), spans_of(F.col("text"), _OTHER)).otherwise(F.array().cast(f"array<{_SPAN}>"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"]))
    with_words = lambda s, kind: F.struct(kind.alias("kind"), *(s[f].alias(f) for f in ("start", "stop", "value")), *_neighbours(F.col("pages"), s))
    return rows.select("doc_id", F.transform("base", lambda s: with_words(s, s["kind"])).alias("base"),
                       F.transform(F.filter(words, apart), lambda s: with_words(s, F.lit(FOUND))).alias("others"))


def discover(spans: DataFrame) -> DataFrame:
    """Identifiers among ``others`` of (doc_id, base, others): doc_id, start, stop and value."""
    seen = written(spans.select("doc_id", F.explode(F.concat("base", "others")).alias("s")).select("doc_id", "s.*")
                   .withColumn("seed", F.col("kind") != FOUND), "identifiers-in-context")
    places = seen.groupBy("value", "before", "after").agg(F.max("seed").alias("seed"))
    sides = F.array(*(F.struct(F.lit(side).alias("side"), word.alias("pattern"))
                      for side, word in (("before", F.col("before")), ("after", F.col("after")), ("shape", _shape(F.col("value"))))))
    graph = places.select("value", "seed", F.explode(sides).alias("p")).groupBy("value", "p.side", "p.pattern").agg(F.count("*").alias("places"))
    seeds = places.groupBy("value").agg(F.max("seed").alias("seed"))
    graph = written(graph.join(seeds, "value").withColumn("score", F.col("seed").cast("double")), "identifier-graph")
    for _ in range(ROUNDS):
        patterns = written(graph.groupBy("side", "pattern").agg(
            F.sum("score").alias("total"), F.count("*").alias("values"), (F.sum("places") - 1).alias("elsewhere")), "identifier-patterns")
        weight = F.col("places") * F.col("elsewhere") / (F.col("elsewhere") + HALF_WEIGHT)
        others = (F.col("total") - F.col("score")) / F.col("values")    # a value doesn't vouch for itself
        scores = (graph.where(~F.col("seed")).join(patterns, ["side", "pattern"]).groupBy("value")
                  .agg(F.sum(weight * others).alias("support"), F.sum(weight).alias("weight"))
                  .select("value", F.when(F.col("weight") > 0, F.col("support") / F.col("weight")).otherwise(0.0).alias("new")))
        graph = written(graph.join(scores, "value", "left").withColumn("score", F.coalesce("new", "score")).drop("new"), "identifier-scores")
    good = written(graph.where(F.col("score") >= LEAST_SCORE).select("value").distinct(), "good-identifiers")
    return seen.where(~F.col("seed")).join(good, "value", "left_semi").select("doc_id", "start", "stop", "value")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, stop, value).

    ``docs`` has doc_id (unique) and text; other columns are ignored.  Spans come by kind (e-mail, IP,
    card, phone, discovered identifiers) and then place; places count code points from 0, ends
    excluded.  Null and empty texts have none."""
    spans = written(find_spans(docs), "personal-data")
    more = written(discover(spans).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop", "value"))).alias("more")), "discovered-identifiers")
    plain = lambda s: F.struct(*(s[f].alias(f) for f in ("kind", "start", "stop", "value")))
    found = F.transform(F.coalesce("more", F.array().cast(f"array<{_SPAN}>")),
                        lambda s: F.struct(F.lit(FOUND).alias("kind"), *(s[f].alias(f) for f in ("start", "stop", "value"))))
    return spans.select("doc_id", "base").join(more, "doc_id", "left").select("doc_id", F.concat(F.transform("base", plain), found).alias("spans"))


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind, like [EMAIL].

    Overlapping spans become one mark.  Null texts stay null."""
    spans = written(personal_data(docs).where(F.size("spans") > 0).select("doc_id", F.array_sort(F.transform(
        "spans", lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.upper(s["kind"]).alias("kind")))).alias("_spans")), "spans-to-redact")

    def replace(row: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            mark = F.concat(state["text"], F.substring(row["text"], state["at"] + 1, s["start"] - state["at"]), F.lit("["), s["kind"], F.lit("]"))
            return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.when(s["start"] >= state["at"], mark).otherwise(state["text"]).alias("text"))
        return F.aggregate(row["spans"], F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                           lambda state: F.concat(state["text"], F.substring(row["text"], state["at"] + 1, F.length(row["text"]))))

    changed = F.when(F.col("_spans").isNotNull(), given(F.struct(F.col(text).alias("text"), F.col("_spans").alias("spans")), replace)).otherwise(F.col(text))
    return docs.join(spans, "doc_id", "left").withColumn(text, changed).select(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and digests of the spans of every document."""
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != FOUND)
    return personal_data(docs).select("doc_id", *map(number, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of the whole ``documents`` table."""
    return personal_data_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
