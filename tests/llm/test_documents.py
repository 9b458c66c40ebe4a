"""Operators on small document tables against plain Python versions."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vitalspark.llm import language, mixing, neardups, passages, privacy, quality, sharding, stages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, component string"
BASE = " ".join(f"w{i}" for i in range(60))


def table(spark, texts, langs=None, sources=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and very long texts."""
    return table(spark, [None, "", " \n\t", "one", "one", BASE, BASE, BASE + " end", "long text " * 20000, None], sources=[None, "a", "a", "b", "b", "a", "a", "a", "c", "c"])


def test_odd_rows_keep_their_number(spark, odd):
    n = odd.count()
    assert quality.judge(odd).count() == n
    assert sharding.shard_documents(odd, 3).count() == n
    assert neardups.near_duplicates(odd).count() == n
    assert passages.cut_repeats(odd).count() == n
    assert mixing.mix(odd).count() == n
    assert privacy.annotate(odd).count() == n
    assert language.label(odd, language.fit(odd)).count() == n


def test_empty_tables_give_empty_results(spark, odd):
    none = odd.limit(0)
    assert quality.judge(none).count() == 0
    assert sharding.shard_documents(none, 3).count() == 0
    for stage in (stages.with_language, stages.without_near_duplicates, stages.without_personal_data, stages.in_proportion):
        assert stage(none).count() == 0


def test_stages_return_the_columns_they_got(spark, odd):
    for stage in (stages.with_language, stages.without_near_duplicates, stages.without_personal_data, stages.in_proportion):
        assert stage(odd).columns == odd.columns


def test_stages_leave_columns_alone_that_are_named_like_their_own(spark):
    names = ["personal", "lang_pred", "lang_score", "_row", "rank", "copies", "size", "component_id"]
    # Made up for the test: the address belongs to nobody.
    docs = table(spark, [f"{BASE} mail a@mail.example", f"{BASE} {BASE[::-1]}"], langs=["en", None]).drop("size").selectExpr("*", *(f"'mine' AS {n}" for n in names))
    for stage in (stages.with_language, stages.without_near_duplicates, stages.without_personal_data, stages.in_proportion):
        got = stage(docs)
        assert got.columns == docs.columns
        assert {r[n] for r in got.collect() for n in names} == {"mine"}
    assert stages.with_language(docs).where("doc_id = 1").first()["lang"] == "en"


def test_repeated_words_and_lines(spark):
    texts = ["a b c d e f a b c d e", "a a a a a a a", "x\nx\n\n\n x\nx", "a b c d e " * 2 + "z " + "a b c d e", BASE]
    got = {r["doc_id"]: r for r in quality.judge(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text)
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen = Counter(windows)
        again = {k + j for k, x in enumerate(windows) if seen[x] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (len(again), len(lines) - len(set(lines)))


def test_bad_hosts_take_their_documents_along(spark):
    # One host fails nearly always, one never, one has a single bad document.
    texts = ["short"] * 49 + [BASE] + [BASE] * 50 + ["short"]
    hosts = ["bad"] * 50 + ["good"] * 50 + ["new"]
    got = quality.judge(table(spark, texts, sources=hosts)).collect()
    by_host = {r["host"]: r["host_rate"] for r in got}
    assert by_host["bad"] > 0.8 > by_host["good"]
    assert by_host["new"] < 1
    assert {r["doc_id"] for r in got if r["kept"]} == set(range(50, 100))


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i // 3}" for i in range(90)] + ["hot"] * 60
    got = sharding.shard_documents(table(spark, texts), 10).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(15)) for s in slots.values()) and len(slots) == 10
    # At most one group is cut at each shard's end; the hot one needs four.
    assert sum(len(s) > 1 for s in homes.values()) <= 9
    assert len(homes["hot"]) <= 6


def test_groups_that_fit_a_shard_stay_whole(spark):
    # Twelve rows per shard; single rows can fill what groups leave.
    texts = [f"group {i}" for i in range(20) for _ in range(2 + i % 5)] + [f"single {i}" for i in range(40)]
    got = sharding.shard_documents(table(spark, texts), 10).collect()
    homes = defaultdict(set)
    for r in got:
        homes[texts[r["doc_id"]]].add(r["shard"])
    assert all(len(s) == 1 for s in homes.values())
    assert Counter(r["shard"] for r in got) == Counter({s: len(texts) // 10 for s in range(10)})


def test_near_duplicates_match_all_pairs(spark):
    words = [f"v{i}" for i in range(100)]
    texts = [None, "", "alone", "ALONE", "Alone b", " ".join(words)]
    for k in range(1, 30):
        changed = list(words)
        changed[: k * 2] = [f"x{k}-{i}" for i in range(k * 2)]
        texts.append(" ".join(changed))
    like = neardups.Similarity(shingle=2, percent=80)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = neardups.near_duplicates(table(spark, texts), like).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_links_draw_different_texts_together(spark):
    docs = table(spark, [f"text {i}" for i in range(400)])
    # Half of the texts come from hosts with eight pages; some hosts mirror each other.
    hosts = [(i, f"host {i // 8}") for i in range(200)] + [(i, f"mirrors {i // 16}") for i in range(0, 200, 3)]
    links = spark.createDataFrame(hosts, "doc_id long, hub string")
    pairs = [(a, b) for a in range(200) for b in range(a) if a // 8 == b // 8]
    cut = []
    for given in (None, links):
        shard = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(docs, 10, links=given).collect()}
        assert Counter(shard.values()) == Counter({s: 40 for s in range(10)})
        cut.append(sum(shard[a] != shard[b] for a, b in pairs))
    assert cut[1] < cut[0] / 2


@pytest.mark.parametrize("main", [1, 20])
def test_members_of_a_bucket_meet_across_blocks(spark, monkeypatch, main):
    monkeypatch.setattr(neardups, "BLOCK_SHINGLES", 700)
    # Each text changes other words of the same original.
    texts = [" ".join(f"x{i}" if (w * 7 + i * 13) % 100 < i % 9 else f"v{w}" for w in range(100)) for i in range(30)]
    like = neardups.Similarity(shingle=2, percent=80)
    docs = table(spark, texts)
    members = neardups.signatures(docs, like, "doc_id", "text").selectExpr(
        "*", "1 AS bucket", f"IF(id < {main}, 0, id) AS component", f"id >= {main} AS apart"
    )
    got = neardups.links_between(members, docs, like, "doc_id", "text").collect()
    sets = [set(zip(t.split(), t.split()[1:], strict=False)) for t in texts]
    want = {(a, b) for a in range(main, 30) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert 0 < len(want) < 435
    # One link to the main component is enough.
    assert {(r["a"], r["b"]) for r in got} <= want
    part = lambda pairs: sorted({(a, max(b, main - 1)) for a, b in pairs})
    assert part((r["a"], r["b"]) for r in got) == part(want)


def test_repeated_passages_match_all_windows(spark):
    length = 80
    a, b = (" ".join(hashlib.sha256(f"{k}{i}".encode()).hexdigest()[:9] for i in range(40)) for k in "ab")
    texts = [a, b, a[50:250] + b[100:179], "ü" * 100, b[:80] + "!" + b[:80], a[:79], None, "zz" + a[10:100] + b[30:125]]
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    got = {r["doc_id"]: r for r in passages.cut_repeats(table(spark, texts), length).collect()}
    for i, d in enumerate(data):
        gone = {k + j for k in range(len(d) - length + 1) if seen[d[k : k + length]] > 1 for j in range(length)}
        assert got[i]["kept"] == bytes(x for k, x in enumerate(d) if k not in gone)
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(d), len(gone))
        assert got[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_mix_meets_targets_in_whole_copies(spark):
    texts = ["w " * (1 + i % 40) for i in range(300)]
    sources = [None if i % 10 == 0 else "hot" if i % 3 else "rare" for i in range(300)]
    got = mixing.mix(table(spark, texts, sources=sources)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        s = sources[r["doc_id"]]
        size[s] += r["size"]
        taken[s] += r["copies"] * r["size"]
        target[s] = r["target"]
        assert 0 <= r["copies"] <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in size:
        assert target[s] <= 2 * size[s] + 1e-6
        assert abs(taken[s] - target[s]) <= 1


@pytest.mark.parametrize(("n_short", "share"), [(500, 0.75), (500, 1.2), (190, 0.5)])
def test_mix_meets_targets_beside_a_very_long_document(spark, n_short, share):
    texts = ["w " * (20 + i * 37 % 381) for i in range(n_short)] + ["w " * 100_000]
    got = mixing.mix(table(spark, texts), share=share).collect()
    assert {r["copies"] for r in got} <= {0, 1, 2}
    assert sum(r["copies"] * r["size"] for r in got) == pytest.approx(got[0]["target"], rel=1e-3)


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(spark):
    texts = [BASE] * 6 + [f"{i} " * 30 for i in range(4)]
    ids = [5] * 4 + [None, 3] + [None, None, 8, 8]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, lang string, source string")
    words = sum(len(t.split()) for t in texts)
    mixed = stages.in_proportion(docs).collect()
    assert abs(sum(len(r["text"].split()) for r in mixed) - 1.5 * words) <= 30
    assert max(Counter(r["text"] for r in mixed if r["text"] != BASE).values()) <= 2
    assert None in {r["doc_id"] for r in mixed}
    left = stages.without_near_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter([(3, BASE), *zip(ids[6:], texts[6:], strict=True)])


def test_a_long_document_gives_way_to_short_ones(spark):
    # The long document alone exceeds the target, which the others can meet.
    rows = [(0, 100, 400, 0.0, 70_000.0), (0, 100_000, 1, 1.0, 70_000.0)]
    classes = spark.createDataFrame(rows, "nth long, size long, n long, rate double, target double")
    got = {r["size"]: r["taken_docs"] for r in mixing.round_copies(classes).collect()}
    assert got == {100: 700, 100_000: 0}


def test_languages_of_whole_and_mixed_texts(spark):
    english = "the cat and the dog sat with that other thing there"
    german = "der hund und die katze sitzen nicht auf dem schönen tisch"
    texts = [english] * 4 + [german] * 4 + [f"{english} {english} {german} {german} {german}", "12 34", None]
    docs = table(spark, texts, langs=["en"] * 4 + ["de"] * 4 + [None] * 3)
    got = {r["doc_id"]: r for r in language.label(docs, language.fit(docs)).collect()}
    assert [got[i]["lang_pred"] for i in (0, 4, 8, 9, 10)] == ["en", "de", "de", "und", "und"]
    assert [s["lang"] for s in got[8]["lang_spans"]] == ["en", "de"]
    assert got[9]["lang_score"] == 0 and got[9]["lang_spans"] == []


# Made up for the test: none of these numbers or addresses belongs to anyone.
PERSONAL = [
    "mail a.b@mail.example.com.c@d.example or x@y",
    "ip 10.0.0.1 and 1.2.3.400 and 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111, not 4111 1111 1111 1112, 12-34",
    "é call +1 (555) 010-9999 now +12",
    "4111-1111-1111-1111" * 3,
    None,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def checked(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_is_found_and_masked(spark):
    got = {r["doc_id"]: r for r in privacy.annotate(table(spark, PERSONAL)).collect()}
    for i, text in enumerate(PERSONAL):
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if checked(k, m.group())]
        assert [(s["kind"], s["start"], s["end"]) for s in got[i]["personal"]] == want
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitise(table(spark, PERSONAL)).collect()}
    assert clean[3] == "é call [phone] now +12"
    assert clean[5] is None


def test_words_that_give_an_entity_away_are_masked(spark):
    # Made up for the test: a name that only ever stands beside one address.
    texts = [f"w{i} the bridge was built by Zebulon zeb@mail.example near the{i} river" for i in range(5)]
    texts += ["the river was near the bridge " * 20] * 20
    got = {r["doc_id"]: r for r in privacy.sanitise(table(spark, texts)).collect()}
    assert "Zebulon" not in got[0]["text"] and "bridge" in got[0]["text"]
    assert got[10]["text"] == texts[10]


def test_evidence_is_pooled_over_addresses_of_a_domain(spark):
    # Made up for the test: each address occurs once, the firm's name beside all of them.
    texts = [f"w{i} ask the Zorblatt office n{i * i}@zorb.example near the{i} river" for i in range(5)]
    texts += ["the river was near the office where they ask " * 20] * 20 + ["Zorblatt alone"]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitise(table(spark, texts)).collect()}
    assert not any("Zorblatt" in got[i] for i in range(5)) and "office" in got[0]
    assert got[25] == texts[25]


def test_secrets_are_masked(spark):
    # Made up for the test: no such token exists.
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'x = "{token}"!', "Donaudampfschifffahrtsgesellschaft", "a" * 30 + "123", f"{token}@mail.example"]
    got = {r["doc_id"]: r["text"] for r in privacy.sanitise(table(spark, texts)).collect()}
    assert got == {0: 'x = "[secret]"!', 1: texts[1], 2: texts[2], 3: "[email]"}


def test_revealing_words_are_masked_in_the_whole_text(spark):
    # Made up for the test: the name also stands far from the address, and
    # one text has the address with no word beside it.
    far = " and then some more of the river" * 5
    texts = [f"w{i} built by Zebulon zeb@mail.example near the{i} river{far} said zebulon{far}" for i in range(5)]
    texts += [f"Zebulon{far}{' 1' * 40} zeb@mail.example{' 1' * 40}", "Zebulon alone" + far]
    texts += ["the river was near the bridge and then some more of said built " * 20] * 20
    got = {r["doc_id"]: r["text"] for r in privacy.sanitise(table(spark, texts)).collect()}
    assert not any("zebulon" in got[i].lower() for i in range(6))
    assert got[6] == texts[6] and "river" in got[0]


def test_a_text_gets_only_revealing_terms_that_it_has(spark):
    # Addresses and texts are made up for the test.
    animals = ("zebra", "quagga")
    texts = [f"{n} {a} ann{n}@firm.example.org {n}" for n in range(6) for a in animals]
    docs = spark.createDataFrame(list(enumerate(texts)), "_key long, _text string")
    got = {r["_key"]: {t["term"] for t in r["_terms"]} for r in privacy.revealing_terms(docs, privacy.Disclosure()).collect()}
    assert got == {i: {animals[i % 2]} for i in range(12)}
