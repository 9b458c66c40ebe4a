"""The corpus queries and the pipeline over the smallest tables."""

import hashlib
import json
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from vitalspark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in queries.documents(spark, folder).collect()}


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*plain.encode(text or "", add_special_tokens=False).ids, 0]


def gapless(rows):
    """Whether pieces fill their sequences from 0 without gaps."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    return len(sequences)


def test_packed_documents(spark, folder, docs, ids):
    got = queries.packed_documents(spark, folder).collect()
    gapless(got)
    assert {r["doc_id"] for r in got} == set(docs)
    for r in got:
        own = ids(docs[r["doc_id"]]["text"])[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(own, dtype="<u4").tobytes())


def test_digests_of_personal_data_and_passages(spark, folder, docs):
    for r in queries.personal_data(spark, folder).collect():
        spans = [s.split(":") for s in r["spans"].split(",") if s]
        base = ",".join(":".join(s) for s in spans if s[0] in ("email", "ip", "card", "phone"))
        assert r["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
        assert r["n_email"] == sum(s[0] == "email" for s in spans)
        for kind, start, end in spans:
            assert kind != "email" or "@" in docs[r["doc_id"]]["text"][int(start) : int(end)]
    for r in queries.deduplicated_passages(spark, folder).collect():
        text = (docs[r["doc_id"]]["text"] or "").encode()
        assert r["n_bytes"] == len(text)
        assert r["n_removed"] or r["kept_sha256"] == hashlib.sha256(text).hexdigest()


def test_languages_of_held_out_documents(spark, folder, docs):
    got = queries.document_languages(spark, folder).collect()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in got)
    known = [r["lang_pred"] == docs[r["doc_id"]]["lang"] for r in got if r["held_out"] and docs[r["doc_id"]]["lang"]]
    assert sum(known) >= 0.9 * len(known) > 0


def test_shards_and_mix(spark, folder, docs):
    shards = defaultdict(list)
    for r in queries.sharded_documents(spark, folder).collect():
        shards[r["shard"]].append(r["slot"])
        assert r["text_crc32"] == zlib.crc32((docs[r["doc_id"]]["text"] or "").encode())
    assert len(shards) == 40 and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    taken, target = defaultdict(int), {}
    for r in queries.mixed_documents(spark, folder).collect():
        doc = docs[r["doc_id"]]
        assert r["size"] == len(WORD.findall(doc["text"] or "")) and r["taken"] <= 2 * r["size"]
        taken[doc["source"]] += r["taken"]
        target[doc["source"]] = r["target"]
    assert all(taken[s] == pytest.approx(target[s], rel=0.05) for s in target)


def test_nearest_and_compressed_embeddings(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    x = {r["vec_id"]: np.floor(1024 * np.array(r["embedding"], dtype=float)) for r in rows}
    got = defaultdict(list)
    for r in queries.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    want = {q: sorted((-int(x[q] @ x[i]), i) for i in x if i != q)[:10] for q in x if q % 100 == 0}
    assert got == want
    coded = queries.compressed_embeddings(spark, folder).collect()
    label = {r["vec_id"]: r["label"] for r in rows}
    total = defaultdict(int)
    for r in coded:
        total[label[r["vec_id"]]] += r["error"]
    assert len(coded) == len(rows)
    assert all(r["label_error"] == total[label[r["vec_id"]]] and re.fullmatch("([0-3][0-9a-f]){16}", r["code"]) for r in coded)


def test_contaminated_documents(spark, folder, docs):
    got = queries.contaminated_documents(spark, folder).collect()
    assert len(got) == len(docs)
    assert all(r["contaminated"] == (r["n_hit"] > 0) == (r["n_items"] > 0) for r in got)
    assert {r["items_sha256"] for r in got if not r["contaminated"]} <= {hashlib.sha256(b"").hexdigest()}


def test_pipeline_packs_what_the_stages_leave(spark, folder, docs, ids):
    got = corpus_pipeline.run(spark, folder).collect()
    gapless(got)
    assert {r["doc_id"] for r in got} <= set(docs)
    by_doc = defaultdict(list)
    for r in got:
        assert len(r["ids"]) == 2 * r["length"]
        by_doc[r["doc_id"]].append(np.frombuffer(r["ids"], dtype="<u2").tolist())
    # A document without personal data keeps its ids, as often as the mix takes it.
    same = sum(ids(docs[i]["text"]) in pieces for i, pieces in by_doc.items())
    assert same > 0.5 * len(by_doc) > 0
