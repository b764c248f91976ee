import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from sparkworks.llm.personal_data import find_spans, personal_data, personal_data_report, redacted

SCHEMA = "doc_id long, text string"
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(value):
    digits = [int(c) for c in value if c.isdigit()][::-1]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


CHECKS = {"email": (EMAIL, lambda v: True), "ip": (IP, lambda v: all(int(p) <= 255 for p in v.split("."))),
          "card": (CARD, luhn), "phone": (PHONE, lambda v: 9 <= sum(c.isdigit() for c in v) <= 15)}


def expected(text):
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in CHECKS.items() for m in p.finditer(text or "") if ok(m[0]))


def test_base_spans_equal_python(spark):
    """Addresses and numbers made up for this test, some of them broken."""
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c@d.e", "é😀", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", "+49 (30) 123-4567 ", "+1 2", "1.2.3.4",
             "256.1.1.1", "1.2.3.4.5.6.7.8.9", "001.02.3.0004", "v2.0", " ", " ", "-", ".", "+", "7", "\n", "a@b.c_d@e.f", "300.0000255.1.1", "1.1.1.0001255"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 12))) for _ in range(400)]
    texts += [None, "", "1" * 4_000, "a" * 4_000, "a@b" + ".c" * 30_000, "1 " * 1500, "a@b.c " * 300]
    frame = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("spans", F.lit("clash")).repartition(6)
    rows = personal_data_report(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (texts[r.doc_id][:200], want[:200], r.spans[:200])
        assert r.n_email == want.count("email")


def test_surroundings_reveal_other_identifiers(spark):
    """Invented contacts: member numbers stand where mail addresses do, version numbers don't."""
    rows = [f"Please write to user{i}@mail.example or call" for i in range(12)]
    rows += ["Please write to MB-77-{0}X or call".format(i) for i in range(2)] + [f"Licensed under version {i}.0 only" for i in range(4)]
    found = {r.doc_id: [s.value for s in r.spans] for r in personal_data(spark.createDataFrame(list(enumerate(rows)), SCHEMA)).collect()}
    assert found[12] == ["MB-77-0X"] and found[13] == ["MB-77-1X"]
    assert all(found[k] == [] for k in range(14, 18))


def test_shape_and_text_edges_reveal_identifiers(spark):
    """Card-like numbers made up for this test: those that fail the checksum have no words, or no known ones, around them."""
    rng = random.Random(3)
    numbers = ["".join(rng.choice("0123456789") for _ in range(16)) for _ in range(400)]
    good, bad = [n for n in numbers if luhn(n)], [n for n in numbers if not luhn(n)][:8]
    grouped = lambda n: " ".join(n[i:i + 4] for i in range(0, 16, 4))
    rows = [f"{'abcdefghij'[i % 10]}{'klmnopq'[i % 7]} {grouped(n) if i % 2 else n} noted" for i, n in enumerate(good)]
    others = [bad[0], f"{bad[1]} first", f"last {bad[2]}", f"one {bad[3]} two", f"three {grouped(bad[4])} four"]
    plain = [f"In {year} the {w} Version {year % 7}.0 came" for year in range(1990, 2020) for w in ("new", "old")]
    found = {r.doc_id: [s.value for s in r.spans if s.kind == "identifier"] for r in personal_data(spark.createDataFrame(list(enumerate(rows + others + plain)), SCHEMA)).collect()}
    assert [found[len(rows) + k] for k in range(5)] == [[bad[0]], [bad[1]], [bad[2]], [bad[3]], [grouped(bad[4])]]
    assert not any(found[k] for k in range(len(rows) + len(others), len(found)))


def test_redaction_keeps_rows_and_columns(spark):
    rows = [(1, "é a@b.de, +49 30 1234567!", "x"), (2, None, "y"), (3, "none", None), (4, "4111111111111111", "z")]
    found = redacted(spark.createDataFrame(rows, "doc_id long, text string, start string"))
    assert sorted(map(tuple, found.collect())) == [(1, "é [EMAIL], [PHONE]!", "x"), (2, None, "y"), (3, "none", None), (4, "[CARD]", "z")]


def test_empty_table(spark):
    assert personal_data_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_table_of_figures_takes_seconds(spark):
    """Figures and one address made up for this test."""
    rng = random.Random(3)
    text = " ".join(f"{rng.randrange(10 ** 6)}.{rng.randrange(99)}" for _ in range(100_000)) + " write to ann@example.org please"
    start = time.monotonic()
    (row,) = find_spans(spark.createDataFrame([(1, text)], SCHEMA)).selectExpr("base", "size(others) as others").collect()
    assert time.monotonic() - start < 60
    assert row.others == 100_000
    assert [(s.kind, text[s.start:s.stop], s.before, s.after) for s in row.base if s.kind == "email"] == [("email", "ann@example.org", "to", "please")]
