"""Jobs on purchases against small tables, made up for these tests, whose results are plain to see."""

from datetime import datetime
from decimal import Decimal

import pytest

from sparkworks.plans import ratings, retail, text

FEED = "transaction_id string, user_id long, product_id long, quantity int, amount double, ts timestamp, ingested_at timestamp"


def _at(day, hour=12):
    return datetime(2025, 3, day, hour)


@pytest.fixture
def folder(spark, tmp_path):
    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_restatements_tell_late_from_corrected(spark, folder):
    rows = [("a", 1, 1, 1, 10.0, _at(1), _at(1)), ("a", 1, 1, 1, 10.0, _at(1), _at(1)),     # delivered twice
            ("a", 1, 1, 1, 12.5, _at(1), _at(5)),                                           # corrected later
            ("b", 1, 1, 1, 3.0, _at(1), _at(1, 13)), ("b", 1, 1, 1, 4.0, _at(1), _at(1, 14)),  # corrected on the day
            ("c", 1, 1, -1, -2.0, _at(1), _at(2, 0)),                                       # arrived at midnight: late
            ("d", 1, 1, 1, None, _at(2), _at(2))]
    got = retail.sales_restatements(spark, folder(transactions=(rows, FEED))).orderBy("day").collect()
    assert [tuple(r)[1:] for r in got] == [(Decimal("14.00"), Decimal("14.50"), 1, 1), (Decimal("0.00"), Decimal("0.00"), 0, 0)]


def test_rating_takes_the_latest_purchase_before_it(spark, folder):
    buys = [("z", 1, 1, 1, 1.0, _at(3), _at(20)), ("y", 1, 1, 2, 1.0, _at(3), _at(3)), ("x", 1, 1, 1, 1.0, _at(1), _at(1)),
            ("w", 1, 1, 1, 1.0, _at(9), _at(9)), ("v", 1, 1, -1, 1.0, _at(4), _at(4)), ("u", 1, 2, 1, 1.0, _at(9), _at(9))]
    stars = [(1, 1, 4.0, _at(5)), (1, 1, 1.0, _at(2)), (1, 2, 3.0, _at(5)), (1, 3, None, _at(5)), (None, 1, 2.0, _at(5))]
    data = folder(transactions=(buys, FEED), ratings=(stars, "user_id long, product_id long, rating double, rated_at timestamp"))
    got = {(r["user_id"], r["product_id"]): (r["rating"], r["transaction_id"], r["bought_at"])
           for r in ratings.verified_ratings(spark, data).collect()}
    assert got == {(1, 1): (4.0, "y", _at(3)), (1, 2): (3.0, None, None), (None, 1): (2.0, None, None)}


def test_search_ignores_order_and_needs_every_word(spark, folder):
    line = '1.2.3.4 - - [01/Mar/2025:10:00:00 +0000] "GET /s?q={} HTTP/1.1" 200 5 "-" "-"'
    log = [("s", line.format(q)) for q in ("Red+fox", "fox,red+fox", "fox+unicorn", "%21", "ÉTÉ")] + [("s", None)]
    posts = [(1, "t", "train", "From: x\n\nthe red fox"), (2, "t", "train", "From: fox\n\nred red FOX fox"),
             (3, "t", "train", "From: red fox\n\nonly a fox"), (4, "t", "train", "red fox"), (5, "t", "train", "h\n\nun été")]
    data = folder(weblog=(log, "source string, line string"), posts=(posts, "post_id long, topic string, split string, text string"))
    got = sorted((r["terms"], r["rank"], r["post_id"]) for r in text.search_posts(spark, data).collect())
    assert got == [("fox red", 1, 2), ("fox red", 2, 1), ("été", 1, 5)]
