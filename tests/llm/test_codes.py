"""Vector codes against plain k-means in whole numbers."""

import math
import random

import numpy as np

from vitalspark.llm.codes import compress

SCHEMA = "vec_id long, embedding array<float>, label int, v string"


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def expected(rows, parts, entries, rounds):
    data = [[math.floor(256 * x) for x in r[1]] for r in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)) if usable(r[1])]
    width = len(data[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, p) for v in data[:entries]] for p in range(parts)]
    nearest = lambda x, book: min(range(len(book)), key=lambda k: (distance(x, book[k]), k))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in data:
                members[nearest(cut(v, p), book)].append(cut(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m, strict=True)] if m else e for m, e in zip(members, book, strict=True)]
    codes = [[nearest(cut(v, p), books[p]) for p in range(parts)] for v in data]
    error = [sum(distance(cut(v, p), books[p][k]) for p, k in enumerate(c)) for v, c in zip(data, codes, strict=True)]
    return sorted(zip(codes, error, strict=True)), books


def test_codes_are_those_of_plain_k_means(spark):
    draw = random.Random(2)
    centres = [[draw.gauss(0, 0.2) for _ in range(8)] for _ in range(9)]
    rows = [(i, [c + draw.gauss(0, 0.03) for c in draw.choice(centres)], i % 3, "x") for i in range(400)]
    # Ties, repeated rows and a far vector, then vectors without a code.
    rows += [(400 + i, [(i % 3) / 256] * 8, 1, None) for i in range(40)] + [rows[50], (900, [90.0] * 8, 1, None)]
    odd = [(901, None, 1, None), (902, [], 1, None), (903, [None] * 8, 1, None), (904, [float("nan")] * 8, 1, None), (905, [float("-inf")] * 8, 1, None)]
    rows = [(i, v and [float(np.float32(x)) for x in v], label, text) for i, v, label, text in rows]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    for rounds in (0, 2, 6):
        coded, books = compress(table, parts=4, entries=12, rounds=rounds)
        got = coded.collect()
        codes, plain = expected(rows, 4, 12, rounds)
        assert books.tolist() == plain
        assert sorted((r["codes"], r["code_error"]) for r in got) == codes
    # Bounds spare most parts the look at all entries.
    assert sum(r["looks"] for r in got) < len(got) * 4 / 2
    assert coded.columns == ["vec_id", "label", "v", "codes", "code_error", "looks"]


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [0.5] * 16, None, None), (2, [0.25] * 32, None, None)], SCHEMA)
    assert [(r["vec_id"], r["codes"]) for r in compress(table)[0].collect()] == [(1, [0] * 16)]
    coded, books = compress(table.limit(0))
    assert coded.count() == 0 and books.size == 0
