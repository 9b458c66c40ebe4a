"""The filter audit against a plain Python version."""

import random
import re
from itertools import permutations

import pytest

from vitalspark.llm.filter_audit import audit, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, n_words string"


def fails(text):
    w = WORD.findall(text)
    return {
        "A": len(w) < 200,
        "B": 100 * len(set(w)) < 50 * len(w),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }


def expected(docs, labels):
    failed = []
    for i, text, lang, _ in docs:
        f = {k for k, v in fails(text or "").items() if v}
        if i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, *_ in docs):
            f.add("E")
        good, toxic = (any(x[0] == i is not None and x[k] == 1 for x in labels) for k in (1, 2))
        failed.append((lang or "", f, good, toxic))
    out, shapley = {}, {}
    for part in {x[0] for x in failed}:
        for order in permutations("ABCDE"):
            left = [x for x in failed if x[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                mine = [x for x in failed if x[0] == part and letter in x[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(mine) - len(gone), sum(x[1] == {letter} for x in mine), sum(x[2] for x in gone), sum(x[3] for x in gone)]
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "日本語", "x" * 9, "x" * 8 + "y", "a" * 70 + "b", "a" * 70 + "c", "Zz", "#tag"]
    texts = []
    for _ in range(80):
        words = draw.choices(vocabulary[: draw.choice([40, 150, len(vocabulary)])], k=draw.choice([5, 199, 200, 230, 400]))
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    texts += [None, "", "", texts[0], texts[0], "LOUD " * 300, "word " * 40_000, "x" * 50_000 + " " + "x" * 50_000]
    langs = ["en", "de", None, ""]
    rows = [(i, t, langs[i % 4], "taken name") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[0], "en", None), (3, texts[0], "de", None)]


def test_counts_of_all_orders(spark, docs):
    labels = [(i, i % 2, i % 3) for i in range(0, 80, 2)] + [(0, 1, 1), (5, None, 1), (None, 1, 1)]
    got = audit(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[n] for n in names) for r in got.collect()} == expected(docs, labels)


def test_measures(spark, docs):
    for r in measured(spark.createDataFrame(docs, SCHEMA).drop("n_words").selectExpr("*", "text as copy")).collect():
        text = r["row"]["copy"] or ""
        w = WORD.findall(text)
        got = [r[m] for m in ("n_words", "n_distinct", "n_points", "n_capitals")]
        assert got == [len(w), len(set(w)), len(text), len(re.findall("[A-Z]", text))]


def test_empty_table(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(spark.createDataFrame(docs, SCHEMA).limit(0), labels).count() == 0
