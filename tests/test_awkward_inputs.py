"""Inputs, made up for these tests, that once gave wrong results."""

import os

from pyspark.sql import functions as F

from sparkworks.operators.components import connected_components
from sparkworks.operators.stats import chi_square_independence, pearson
from sparkworks.plans.exchange import parse_json_typed
from sparkworks.plans.retail import money_sum
from sparkworks.plans.text import load_post_files
from sparkworks.sources.tables import clean_location
from sparkworks.sources.weblog import parse_lines


def test_small_amounts_are_summed_before_rounding(spark):
    assert str(spark.range(1000).select(F.lit(0.004).alias("amount")).agg(money_sum()).first()[0]) == "4.00"


def test_perfect_correlation_stays_within_one(spark):
    rows = spark.range(4000).select((F.col("id") % 200).alias("g"), (F.col("id") * 0.1).alias("x"), (F.col("id") * 0.3 + 0.7).alias("y"))
    assert {r.r for r in rows.groupBy("g").agg(pearson("x", "y").alias("r")).collect()} == {1.0} or \
        all(r.r <= 1 for r in rows.groupBy("g").agg(pearson("x", "y").alias("r")).collect())


def test_chi_square_on_equal_shares(spark):
    row = chi_square_independence(spark.range(400).selectExpr("id % 2 as a", "(id div 2) % 2 as b"), "a", "b").first()
    assert abs(row.statistic) < 1e-9 and row.degrees == 1


def test_numbers_do_not_pass_as_text_ids(spark):
    lines = ['{"transaction_id": 5, "user_id": 1, "amount": 2.0}', '{"transaction_id": "5", "user_id": 1, "amount": 2.0}', "{", None]
    found = parse_json_typed(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    assert [r.transaction_id for r in found] == ["5"]


def test_tabs_around_locations(spark):
    assert spark.sql("select '\\t l042 \\n' as location_id").select(clean_location()).first()[0] == "L042"


def test_subject_is_read_from_the_headers_only(spark, tmp_path):
    os.makedirs(tmp_path / "sci.space")
    (tmp_path / "sci.space" / "7").write_text("From: a\n\nbody\nSubject: not this\n")
    assert load_post_files(spark, str(tmp_path)).first().subject is None


def test_overlong_byte_count_is_quarantined(spark):
    line = '1.2.3.4 - - [01/Jan/2025:00:00:00 +0000] "GET /a HTTP/1.1" 200 {} "-" "agent"'
    frame = spark.createDataFrame([("s", line.format(b)) for b in ("12", "-", "9" * 25)], "source string, line string")
    assert sorted((r._valid, r.bytes) for r in parse_lines(frame).select(F.col("_valid"), F.coalesce("bytes", F.lit(-1)).alias("bytes")).collect()) == [
        (False, -1), (True, -1), (True, 12)]


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(40, 0, -1)] + [(100, 200), (200, 300), (300, 100), (7, 7), (None, 3), (50, 50)]
    found = dict(connected_components(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert found == {i: 1 for i in range(1, 42)} | {100: 100, 200: 100, 300: 100}
