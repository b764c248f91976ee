"""Round trips of the text and binary record formats on small frames with awkward values."""

import os
import tempfile


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="fmt-"), name)


def test_parse_json_typed_drops_bad_records(spark):
    # Records below are made up for the test, including the malformed ones.
    lines = ['{"transaction_id": "T1", "user_id": 5, "product_id": 7, "quantity": 2, "amount": 9.5}',
             '{"transaction_id": "T2", "user_id": 6, "amount": 1.0}',
             '{"transaction_id": "T3", "user_id": "six", "amount": 1.0}',
             '{"transaction_id": "T4", "user_id": 6}',
             '{"transaction_id": "T5", "user_id": 6, "amount": 1.0',
             '[1, 2, 3]', 'not json', '']
    from sparkworks.plans.exchange import parse_json_typed
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = sorted(tuple(r) for r in parse_json_typed(df).collect())
    assert got == [("T1", 5, 7, 2, 9.5), ("T2", 6, None, None, 1.0)]


def test_load_post_files_splits_headers_and_body(spark):
    # Article text below is made up for the test.
    root = tempfile.mkdtemp(prefix="posts-")
    os.makedirs(os.path.join(root, "rec.chess"))
    with open(os.path.join(root, "rec.chess", "42"), "w", encoding="utf-8") as fh:
        fh.write("From: a@b.test\nSubject:  Opening é \nLines: 2\n\nbody line\n\nmore")
    with open(os.path.join(root, "rec.chess", "43"), "w", encoding="utf-8") as fh:
        fh.write("From: c@d.test\nLines: 0")
    from sparkworks.plans.text import load_post_files
    got = sorted(tuple(r) for r in load_post_files(spark, root).collect())
    assert got == [("rec.chess", 42, "Opening é", "body line\n\nmore"), ("rec.chess", 43, None, "")]
