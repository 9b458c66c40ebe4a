import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalspark.llm import packing, stages

CAPACITY = 20


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def check_layout(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def fewest(lengths, capacity):
    """Smallest number of sequences, by trying all packings."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, [*rest, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_fixed_sets_belong_to_a_best_packing():
    draw = random.Random(3)
    for _ in range(60):
        lengths = sorted((draw.randint(3, 15) for _ in range(9)), reverse=True)
        counts = {n: lengths.count(n) for n in set(lengths)}
        blocks, rest = packing.fix_dominating(counts, CAPACITY)
        left = sorted((n for n, c in rest.items() for _ in range(c)), reverse=True)
        fixed = sum(times for times, _ in blocks)
        assert fixed + (fewest(left, CAPACITY) if left else 0) == fewest(lengths, CAPACITY)


def test_pack_places_every_piece_once(spark):
    draw = random.Random(5)
    rows = [(i, 0, draw.randint(1, CAPACITY)) for i in range(300)] + [(7, 0, 4), (7, 0, 4)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long").withColumn("rank", F.lit("kept"))
    got = packing.pack(pieces, CAPACITY).collect()
    assert {r["rank"] for r in got} == {"kept"}
    assert sorted((r["doc_id"], r["length"]) for r in got) == sorted((d, n) for d, _, n in rows)
    used = check_layout(got, CAPACITY)
    assert used <= 1.05 * sum(n for _, _, n in rows) / CAPACITY + 1


def test_pack_of_nothing(spark):
    pieces = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert packing.pack(pieces).count() == 0


def test_pieces_hold_the_tokenizers_ids(spark, ranks):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    texts = ["", None, "One  two\n three.", "Größe 12 <|endoftext|>", "word " * 50, "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit(1))
    got = {}
    for r in packing.token_pieces(docs, ranks, capacity=16).orderBy("doc_id", "piece").collect():
        got.setdefault(r["doc_id"], []).append(r)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(r["ids"] for r in got[i]) == np.array(ids, dtype="<u4").tobytes()
        assert all(r["length"] == 16 for r in got[i][1:]) and got[i][0]["start"] == 0


def test_sequences_hold_the_ids_of_every_text(spark, ranks):
    texts = ["one two three", "one two three", "word " * 50, None]
    docs = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    got = stages.as_sequences(docs, ranks, capacity=16).collect()
    check_layout(got, 16)
    assert all(len(r["ids"]) == 2 * r["length"] for r in got)
    want = packing.token_pieces(docs, ranks, capacity=16, id_bytes=2).collect()
    assert sorted((r["piece"], bytes(r["ids"])) for r in got) == sorted((r["piece"], bytes(r["ids"])) for r in want)
