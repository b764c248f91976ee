import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkworks.llm.packing import WINDOW, arrange, pack_documents, word_tokenizer


def made_up_texts(seed, count):
    """Words invented for this test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé'1,") for _ in range(rng.randint(1, 9)))
    return [" ".join(word() for _ in range(rng.choice([3, 40, 300, 1500]))) for _ in range(count)]


ODD = [None, "", " \n", "It's  A-OK, €5.\x0b<|endoftext|> <|EndOfText|>", "İ ΑΣ á a ́b 😀", "x" * 300_000 + " end"]


@pytest.mark.parametrize("lot", [6_000_000, 20_000])
def test_every_token_lies_in_one_place(spark, lot):
    from tokenizers import Tokenizer

    texts = ODD + made_up_texts(3, 200)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("clash")).repartition(3)
    pieces = pack_documents(docs, word_tokenizer(), lot_tokens=lot).collect()
    tokenizer = Tokenizer.from_file(word_tokenizer())
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        by_document[p.doc_id].append((p.start, ids))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for number, text in enumerate(texts):
        joined = [i for start, ids in sorted(by_document[number]) for i in ids]
        assert joined == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(by_document[number])[0][0] == 0
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == WINDOW or end & (end - 1) == 0 and end < WINDOW


def test_few_documents_are_cut():
    sizes = np.random.default_rng(1).integers(1, 2000, 5000)
    pieces = arrange(sizes)
    assert len(pieces) < 1.25 * len(sizes)
    assert sum(p[2] for p in pieces) == sizes.sum()


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), word_tokenizer()).collect() == []
