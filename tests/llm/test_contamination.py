"""The search for benchmark passages against a plain Python version."""

import random
import re

import pytest

from vitalspark.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    w = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        i = words(item)
        n = min(window, len(i))
        passages = {tuple(i[k : k + n]) for k in range(len(i) - n + 1)} if n else set()
        for k in range(len(w) - n + 1):
            if tuple(w[k : k + n]) in passages:
                hit |= set(range(k, k + n))
                found.add(item_id)
    return len(w), sorted(hit), sorted(found, key=str)


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    vocabulary = ["a", "b", "C3", "naïve", "über", "x" * 20, "x" * 12 + "y" + "x" * 7, "the", "Of", "0"]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(i, text(draw.choice([3, 9, 10, 11, 40]))) for i in range(30)]
    items += [(7, "repeated id with other words and ten of them in all"), (None, text(12)), (40, ""), (41, None), (42, items[0][1]), (43, "single")]
    docs = []
    for _ in range(120):
        parts = [text(draw.randrange(40))]
        for _ in range(draw.randrange(3)):
            cut = words(draw.choice(items)[1])
            at = draw.randrange(len(cut) + 1)
            parts += [draw.choice([", ", "\n", "--"]).join(cut[at : at + draw.randrange(30)]), text(draw.randrange(90))]
        docs.append(" ".join(parts))
    docs += [None, "", " \n", "Single", docs[0], docs[0], "x" * 100_000, "The quick " * 30_000 + items[3][1].upper()]
    return list(enumerate(docs)) + [(0, docs[0]), (None, docs[1])], items


@pytest.mark.parametrize("item_bytes", [10**6, 200])
def test_hits_are_those_of_all_windows(spark, tables, item_bytes):
    docs, items = tables
    rows = spark.createDataFrame([(*d, "kept out") for d in docs], "doc_id long, text string, items string")
    found = find_passages(rows, spark.createDataFrame(items, "item_id long, text string"), item_bytes=item_bytes).collect()
    read = lambda r: (r["n_words"], [k for x in r["hits"] for k in range(x["first"], x["last"] + 1)], sorted(r["items"], key=str))
    place = lambda x: (x[0] is None, x)
    got = sorted(((r["doc_id"], str(read(r))) for r in found), key=place)
    assert got == sorted(((i, str(expected(text, items))) for i, text in docs), key=place)
    for r in found:
        assert len(r["items"]) == len(set(r["items"]))
        assert all(a["last"] + 1 < b["first"] for a, b in zip(r["hits"], r["hits"][1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert find_passages(docs, items.limit(0)).collect() == [(1, 2, [], [])]
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items).first()["items"] == ["a"]
