"""Text jobs over newsgroup posts and mail: counts, tokens, co-occurrence and classifiers.

Posts may be stored more than once (rows equal in ``post_id`` are copies), so
every job reads each post once.  A post's body is the text after the first
blank line; words are maximal runs of characters other than ASCII white space,
punctuation attached and case kept unless a job says otherwise.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.operators.relational import top_n_per_group, with_row_index
from sparkworks.operators.text import (NON_WHITESPACE_CHAR, best_texts, body_of, code_points, explode_tokens, letter_words,
                                       neighbour_pairs, tokens)
from sparkworks.plans.weblog import PARSED_WEBLOG_CTE
from sparkworks.session import work_path, written
from sparkworks.sources.tables import read_table
from sparkworks.sources.weblog import parsed_requests

log = logging.getLogger(__name__)

# DuckDB text: each post once, its body, and its words.
POST_WORDS_CTE = """
p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
b AS (SELECT post_id, topic, split, CASE WHEN strpos(text, chr(10) || chr(10)) > 0
                            THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body FROM p),
w AS (SELECT post_id, unnest(list_filter(regexp_split_to_array(body, '[ \\t\\n\\r\\x0B\\f]+'), lambda x: x <> '')) AS word FROM b)"""


def unique_posts(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    cols = columns or ["post_id", "topic", "split", "text"]
    return read_table(spark, data_dir, "posts", cols).dropDuplicates(["post_id"])


def post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_posts(spark, data_dir).select("post_id", "topic", "split", body_of("text").alias("body"))


def sorted_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all bodies, ranked by count then word, written as '(word,count)' lines."""
    words = explode_tokens(post_bodies(spark, data_dir), F.col("body"), [], token="word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    ranked = with_row_index(counts, [F.col("count").desc(), F.col("word").asc()], name="_idx")
    result = ranked.select((F.col("_idx") + 1).alias("rank"), "word", "count")
    out = work_path(spark, "word-counts")
    (result.repartitionByRange("rank").sortWithinPartitions("rank")
     .select(F.format_string("(%s,%d)", "word", "count").alias("value"))
     .write.mode("error").text(out))
    return result


SORTED_WORD_COUNT_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, word) AS rank, word, count(*) AS count FROM w GROUP BY word
"""


def word_count_min_length(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Word counts after stripping one trailing ',', '.' or ';' and dropping words under ``n`` characters."""
    words = explode_tokens(post_bodies(spark, data_dir), F.col("body"), [], token="word")
    stripped = words.select(F.regexp_replace("word", "[,.;]$", "").alias("word")).where(F.char_length("word") >= n)
    return stripped.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_MIN_LENGTH_SQL = f"""
WITH {POST_WORDS_CTE},
s AS (SELECT regexp_replace(word, '[,.;]$', '') AS word FROM w)
SELECT word, count(*) AS count FROM s WHERE length(word) >= 3 GROUP BY word
"""


def doc_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts within each post, ranked by count then word."""
    words = explode_tokens(post_bodies(spark, data_dir), F.col("body"), ["post_id"], token="word")
    counts = words.groupBy("post_id", "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("post_id").orderBy(F.col("count").desc(), F.col("word").asc())
    return counts.select("post_id", "word", "count", F.row_number().over(w).alias("rank"))


DOC_WORD_COUNT_SQL = f"""
WITH {POST_WORDS_CTE}
SELECT post_id, word, count(*) AS count,
       CAST(row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, word) AS INTEGER) AS rank
FROM w GROUP BY post_id, word
"""


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each lower-cased code point that is not white space, over mail bodies."""
    bodies = read_table(spark, data_dir, "emails", ["body"])
    chars = bodies.select(F.explode(F.regexp_extract_all(F.lower("body"), F.lit(NON_WHITESPACE_CHAR), 1)).alias("character"))
    return chars.groupBy("character").agg(F.count(F.lit(1)).alias("count"))


CHAR_COUNT_SQL = """
SELECT c AS character, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(body), '([^\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}])', 1)) AS c FROM emails)
GROUP BY c
"""


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more distinct lower-cased words made of the same letters."""
    words = explode_tokens(post_bodies(spark, data_dir), F.col("body"), [], token="word")
    cleaned = words.select(F.regexp_replace(F.lower("word"), "^[^\\p{L}]+|[^\\p{L}]+$", "").alias("word")) \
        .where(F.col("word") != "").distinct()
    signed = cleaned.select(F.array_join(F.array_sort(code_points(F.col("word"))), "").alias("signature"), "word")
    groups = signed.groupBy("signature").agg(F.array_sort(F.collect_list("word")).alias("words"))
    return groups.select("signature", "words", F.size("words").cast("int").alias("size")).where("size >= 2")


def relative_frequency(spark: SparkSession, data_dir: str, window: int = 2) -> DataFrame:
    """For each word, the share of each neighbour among all its neighbour occurrences (same line)."""
    lines = post_bodies(spark, data_dir).select(F.explode(F.split("body", "\n")).alias("line"))
    # The words get a column of their own: each use of an expression would split the line again.
    words = lines.select(tokens(F.col("line")).alias("words"))
    pairs = words.select(F.explode(neighbour_pairs(F.col("words"), window)).alias("p")).select("p.*")
    counts = pairs.groupBy("word", "neighbour").agg(F.count(F.lit(1)).alias("pairs"))
    totals = counts.groupBy("word").agg(F.sum("pairs").alias("_total"))
    return counts.join(totals, "word").select("word", "neighbour", "pairs",
                                              (F.col("pairs") / F.col("_total")).alias("frequency"))


RELATIVE_FREQUENCY_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
b AS (SELECT post_id, CASE WHEN strpos(text, chr(10) || chr(10)) > 0
                      THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body FROM p),
l AS (SELECT post_id, ln, list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\x0B\\f]+'), lambda x: x <> '') AS ws
      FROM (SELECT post_id, unnest(string_split(body, chr(10))) AS line, generate_subscripts(string_split(body, chr(10)), 1) AS ln FROM b)),
t AS (SELECT post_id, ln, i, ws[i] AS word, len(ws) AS n FROM l, range(1, len(ws) + 1) r(i)),
pr AS (SELECT a.word, b.word AS neighbour FROM t a JOIN t b
       ON a.post_id = b.post_id AND a.ln = b.ln AND b.i <> a.i AND abs(b.i - a.i) <= 2),
c AS (SELECT word, neighbour, count(*) AS pairs FROM pr GROUP BY 1, 2)
SELECT word, neighbour, pairs, pairs / sum(pairs) OVER (PARTITION BY word) AS frequency FROM c
"""


def key_lines_by_first_word(spark: SparkSession, data_dir: str, max_len: int = 20) -> DataFrame:
    """Short non-empty lines of each post keyed by their first space-separated word."""
    posts = unique_posts(spark, data_dir, ["post_id", "text"])
    lines = posts.select("post_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    kept = lines.where((F.col("line") != "") & (F.char_length("line") < max_len))
    return kept.select("post_id", F.col("line_no").cast("int").alias("line_no"),
                       F.substring_index("line", " ", 1).alias("first_word"), "line")


KEY_LINES_BY_FIRST_WORD_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
l AS (SELECT post_id, unnest(string_split(text, chr(10))) AS line,
             generate_subscripts(string_split(text, chr(10)), 1) - 1 AS line_no FROM p)
SELECT post_id, CAST(line_no AS INTEGER) AS line_no, split_part(line, ' ', 1) AS first_word, line
FROM l WHERE line <> '' AND length(line) < 20
"""


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each body with its 0-based position."""
    toks = explode_tokens(post_bodies(spark, data_dir), F.col("body"), ["post_id"], pos="pos", token="token")
    return toks.select("post_id", F.col("pos").cast("int").alias("pos"), "token")


POST_TOKENS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
b AS (SELECT post_id, CASE WHEN strpos(text, chr(10) || chr(10)) > 0
                      THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body FROM p),
t AS (SELECT post_id, list_filter(regexp_split_to_array(body, '[ \\t\\n\\r\\x0B\\f]+'), lambda x: x <> '') AS ws FROM b)
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, ws[i] AS token FROM t, range(1, len(ws) + 1) r(i)
"""


def post_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words of each post that stand out most against all posts.

    Words are runs of letters and digits of any script, in lower case.  A word scores its occurrences
    times ln((posts + 1) / (posts with the word + 1)); ties go to the smaller word."""
    bodies = post_bodies(spark, data_dir)
    words = (bodies.select("post_id", F.explode(letter_words("body")).alias("word"))
             .groupBy("post_id", F.lower("word").alias("word")).agg(F.count("*").alias("occurrences")))
    used = words.groupBy("word").agg(F.count("*").alias("posts"))
    score = F.col("occurrences") * F.log((F.lit(bodies.count()) + 1) / (F.col("posts") + 1))
    scored = words.join(used, "word").withColumn("score", F.round(score, 6))
    return top_n_per_group(scored, ["post_id"], [F.col("score").desc(), "word"], n).select(
        "post_id", F.col("rank").cast("int").alias("rank"), "word", "occurrences", "score")


POST_KEYWORDS_SQL = """
WITH p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
b AS (SELECT post_id, CASE WHEN strpos(text, chr(10) || chr(10)) > 0
                      THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body FROM p),
w AS (SELECT post_id, lower(unnest(regexp_extract_all(body, '[\\p{L}\\p{Nd}]+'))) AS word FROM b),
c AS (SELECT post_id, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
s AS (SELECT *, round(occurrences * ln(((SELECT count(*) FROM p) + 1) / (count(*) OVER (PARTITION BY word) + 1)), 6) AS score FROM c)
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY score DESC, word) AS INTEGER) AS rank, word, occurrences, score
FROM s QUALIFY rank <= 10
"""


def search_posts(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best posts for each search that visitors typed, of those that hold all of its words.

    Searches with the same words are one.  A post scores, per word, its occurrences times
    ln((posts + 1) / (posts with the word + 1))."""
    bodies = post_bodies(spark, data_dir)
    typed = parsed_requests(read_table(spark, data_dir, "weblog", ["source", "line"])).select("query").distinct()
    words = F.array_sort(F.array_distinct(F.transform(letter_words("query"), F.lower)))
    searches = typed.select(F.array_join(words, " ").alias("terms")).where("terms != ''").distinct()
    postings = (bodies.select("post_id", F.explode(letter_words("body")).alias("word"))
                .groupBy("post_id", F.lower("word").alias("word")).agg(F.count("*").alias("occurrences")))
    best = best_texts(searches, postings, "post_id", bodies.count(), n)
    return best.select("terms", F.col("rank").cast("int").alias("rank"), "post_id", "score")


SEARCH_POSTS_SQL = f"""
WITH {PARSED_WEBLOG_CTE},
p AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY text) = 1),
b AS (SELECT post_id, CASE WHEN strpos(text, chr(10) || chr(10)) > 0
                      THEN substr(text, strpos(text, chr(10) || chr(10)) + 2) ELSE '' END AS body FROM p),
w AS (SELECT post_id, lower(unnest(regexp_extract_all(body, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM b),
c AS (SELECT post_id, word, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS used FROM w GROUP BY 1, 2),
q AS (SELECT DISTINCT list_sort(list_distinct(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{Nd}}]+'), lambda x: lower(x)))) AS words
      FROM requests),
t AS (SELECT words, unnest(words) AS word FROM q),
s AS (SELECT words, post_id, round(sum(occurrences * ln(((SELECT count(*) FROM p) + 1) / (used + 1))), 6) AS score
      FROM t JOIN c USING (word) GROUP BY words, post_id HAVING count(*) = len(words))
SELECT array_to_string(words, ' ') AS terms,
       CAST(row_number() OVER (PARTITION BY words ORDER BY score DESC, post_id) AS INTEGER) AS rank, post_id, score
FROM s QUALIFY rank <= 10
"""


def load_post_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of article files laid out as '<topic>/<post_id>', one row per file."""
    from sparkworks.sources.files import read_whole_files
    files = read_whole_files(spark, folder)
    parts = F.split("path", "/")
    header = F.substring_index("content", "\n\n", 1)
    subject = F.regexp_extract(header, "(?m)^Subject: (.*)$", 1)
    return files.select(
        F.element_at(parts, -2).alias("topic"),
        F.element_at(parts, -1).cast("bigint").alias("post_id"),
        F.when(header.rlike("(?m)^Subject: "), F.trim(subject)).alias("subject"),
        body_of("content").alias("body"))


def posts_csv_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write posts as quoted CSV (fields with newlines) and parse whole records back."""
    from sparkworks.sources.files import read_csv, write_csv
    posts = read_table(spark, data_dir, "posts", ["post_id", "topic", "split", "text"])
    path = work_path(spark, "posts-csv")
    write_csv(posts, path, header=True, quote_all=True)
    return read_csv(spark, path, "post_id bigint, topic string, split string, text string", header=True, multiline=True)


POSTS_CSV_MULTILINE_SQL = "SELECT post_id, topic, split, text FROM posts"


def pipe_words_through_command(spark: SparkSession, data_dir: str, command: str = "tr ' ' '\\n'") -> DataFrame:
    """Stream mail subjects through an external line command, one process per partition."""
    subjects = read_table(spark, data_dir, "emails", ["subject"]).where(F.col("subject").isNotNull())
    lines = subjects.select(F.regexp_replace("subject", "\r\n|\r|\n", " ").alias("line"))
    piped = lines.rdd.map(lambda r: r[0]).pipe(command)
    return spark.createDataFrame(piped.map(lambda s: (s,)), "word string").where(F.col("word") != "")


PIPE_WORDS_THROUGH_COMMAND_SQL = """
SELECT w AS word FROM (SELECT unnest(string_split(regexp_replace(subject, '\\r\\n|\\r|\\n', ' ', 'g'), ' ')) AS w
                       FROM emails WHERE subject IS NOT NULL) WHERE w <> ''
"""


# ---------------------------------------------------------------- models

def topic_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes on lower-cased word counts: train posts in, test predictions out."""
    from sparkworks.operators.ml import classification_accuracy, multinomial_naive_bayes
    bodies = post_bodies(spark, data_dir).select("post_id", "topic", "split",
                                                 tokens(F.lower("body")).alias("words"))
    predictions = written(multinomial_naive_bayes(bodies.where("split = 'train'"), bodies.where("split = 'test'"),
                                                  "post_id", "topic", "words", work_path(spark, "naive-bayes")), "topics")
    log.info("topic_naive_bayes test accuracy %.4f", classification_accuracy(predictions, "topic", "predicted") or 0.0)
    return predictions


def multinomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-class logistic model on hashed word counts: train posts in, test predictions out."""
    from sparkworks.operators.ml import multinomial_topics
    bodies = post_bodies(spark, data_dir).select("post_id", "topic", "split",
                                                 tokens(F.lower("body")).alias("words"))
    return multinomial_topics(bodies)


def spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic spam filter: held-out accuracy reported, model saved, unlabeled mail scored."""
    from sparkworks.operators.ml import spam_filter
    mail = read_table(spark, data_dir, "emails", ["msg_id", "subject", "body", "is_spam"])
    text = F.lower(F.concat_ws(" ", F.coalesce("subject", F.lit("")), "body"))
    words = mail.select("msg_id", "is_spam", tokens(text, "[^\\p{L}\\p{Nd}]+").alias("words"))
    scored, accuracy = spam_filter(words, work_path(spark, "spam-model"))
    log.info("spam_classifier held-out accuracy %.4f", accuracy)
    return scored


def word2vec_synonyms(spark: SparkSession, data_dir: str, n: int = 40) -> DataFrame:
    """Skip-gram word vectors over lower-cased bodies; nearest words to the most frequent long word."""
    from sparkworks.operators.ml import nearest_words
    sentences = post_bodies(spark, data_dir).select(tokens(F.lower("body")).alias("words"))
    counts = sentences.select(F.explode("words").alias("w")).where(F.col("w").rlike("^\\p{L}{4,}$")) \
        .groupBy("w").count()
    query = counts.orderBy(F.col("count").desc(), F.col("w").asc()).first()["w"]
    return nearest_words(sentences, query, n)
