"""Access-log parsing on made-up lines covering the valid shape and the usual defects."""

from sparkworks.sources.weblog import parsed_requests, quarantine

# Log lines below are invented for the test.
VALID = '10.0.0.1 - alice [05/Jan/2025:09:01:02 +0000] "GET /search?q=red+shoes%21&x=1 HTTP/1.1" 200 512 "-" "curl/8"'
ANONYMOUS = '2001:db8::1 - - [05/Jan/2025:10:00:00 +0000] "POST /login HTTP/1.1" 302 - "https://ex.test/" "-"'
NO_AGENT = '10.0.0.2 - bob [06/Jan/2025:23:59:59 +0000] "GET / HTTP/1.1" 404 0'
LINES = [
    ("s1", VALID), ("s1", ANONYMOUS), ("s2", NO_AGENT),
    ("s2", ""), ("s2", "10.0.0.3 - - [07/Jan/20"), ("s3", '10.0.0.4 - x [07/Jan/2025:01:00:00 +0000] "GET /a" 200 1'),
    ("s3", "\x00\x1f garbage"), ("s3", '10.0.0.5 - x [32/Jan/2025:01:00:00 +0000] "GET /a HTTP/1.1" 200 1'),
]


def test_valid_lines_parse_to_typed_fields(spark):
    df = spark.createDataFrame(LINES, "source string, line string")
    rows = {r["ip"]: r for r in parsed_requests(df).collect()}
    assert set(rows) == {"10.0.0.1", "2001:db8::1", "10.0.0.2"}
    v = rows["10.0.0.1"]
    assert (v["user"], v["method"], v["path"], v["status"], v["bytes"]) == ("alice", "GET", "/search?q=red+shoes%21&x=1", 200, 512)
    assert v["query"] == "red shoes!"
    assert v["referrer"] is None and v["agent"] == "curl/8"
    assert str(v["ts"]) == "2025-01-05 09:01:02"
    a = rows["2001:db8::1"]
    assert a["user"] is None and a["bytes"] is None and a["query"] is None and a["agent"] is None
    n = rows["10.0.0.2"]
    assert n["referrer"] is None and n["agent"] is None and n["bytes"] == 0


def test_invalid_lines_go_to_quarantine_whole(spark):
    df = spark.createDataFrame(LINES, "source string, line string")
    bad = sorted((r["source"], r["line"]) for r in quarantine(df).collect())
    assert len(bad) == 5
    assert ("s2", "") in bad and ("s3", "\x00\x1f garbage") in bad


def test_control_characters_stay_in_their_fields(spark):
    line = VALID.replace("alice", "al\x01ce\x02a\x02").replace("curl/8", "\x01agent\x02b")
    (row,) = parsed_requests(spark.createDataFrame([("s1", line)], "source string, line string")).collect()
    assert (row["user"], row["status"], row["agent"]) == ("al\x01ce\x02a\x02", 200, "\x01agent\x02b")
