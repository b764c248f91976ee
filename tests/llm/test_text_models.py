import random

from pyspark.sql import functions as F

from sparkworks.llm.languages import fit_centroids, identify_languages
from sparkworks.llm.quality import score_quality


def test_languages_and_quality_of_unseen_texts(spark):
    """Two made-up alphabets stand for languages, repeated words for poor quality."""
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(5))
    rows = []
    for i in range(240):
        letters = "abcdef" if i % 2 else "uvwxyé"
        good = i % 3 > 0
        text = " ".join(word(letters) for _ in range(40)) if good else " ".join([word(letters)] * 40)
        rows.append((i, text, "one" if i % 2 else "two", int(good)))
    odd = [(900, None, None, None), (901, "", "one", None), (902, "12 !", None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, quality int").withColumn("score", F.lit("clash"))
    known = docs.where("doc_id < 160")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_centroids(known)).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows) and all(found[i] == "und" for i, *_ in odd)
    scores = {r.doc_id: r for r in score_quality(docs, known.select("doc_id", "quality")).collect()}
    assert len(scores) == len(rows) + 3 and all(0 <= r.score <= 1 for r in scores.values())
    assert sum(scores[i].predicted == good for i, _, _, good in rows[160:]) >= 76
