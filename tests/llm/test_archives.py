import hashlib

from pyspark.sql import functions as F

from sparkworks.llm.archives import read_archives, with_original_payloads, write_archives
from sparkworks.session import work_path

SCHEMA = "record_id long, target_uri string, payload string"
LONG = "page \r\n\r\nWARC/1.1\r\n\r\n é€😀 " * 20


def test_round_trip_with_revisits(spark):
    rows = [(9, "http://a.example/x", LONG), (4, "http://b.example/\r\nX: y", LONG), (7, None, LONG), (1, "u", "short"),
            (2, "u", "short"), (3, "u", None), (5, "u", ""), (6, "u", "x" * 100), (8, "u", "x" * 100), (10, "u", "é" * 50), (11, "u", "é" * 50)]
    path = work_path(spark, "test-archives")
    write_archives(spark.createDataFrame(rows, SCHEMA).withColumn("refers_to", F.lit("clash")).repartition(3), path)
    found = {r.record_id: r for r in with_original_payloads(read_archives(spark, path)).collect()}
    assert {k: r.payload for k, r in found.items()} == {i: p or "" for i, _, p in rows}
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {9: 4, 7: 4, 8: 6, 11: 10}
    assert found[9].payload_digest == hashlib.sha256(LONG.encode()).hexdigest()
    assert found[9].payload_bytes == len(LONG.encode())
    assert found[7].target_uri == "urn:record:7" and found[4].target_uri == "http://b.example/%20%20X:%20y"


def test_empty_table(spark):
    path = work_path(spark, "test-archives")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).collect() == []
