"""Finds and masks personal data, and the words that would still reveal it.

Patterns find e-mail and IP addresses, card and phone numbers, and secrets such
as access tokens.  A word beside such an entity may identify it even after
masking.  How strongly it does is estimated from the whole corpus, for what
entities have in common: the mail domain, the network, the first digits.  It is
the share of the entity's information that seeing the word gives away, which is
the pointwise mutual information of both over the entity's own information.
Words above one threshold are replaced by their kind, above a higher one they
are removed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.tables import boxed, let, unboxed
from vitalspark.session import materialize

# Possessive repeats and the look-behinds only avoid retries inside a run of
# characters from which no match can start; the matches are those of
#   email  [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip     [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card   [0-9]([ -]?[0-9])+ with 16 digits or more
#   phone  \+[0-9][ ().0-9-]+[0-9]
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Long runs of letters and digits, which no language has.
SECRET = r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+"
# What a text must contain for the pattern to be worth trying.
HINTS = {"email": "@", "ip": ".", "card": None, "phone": "+"}
# Words that may reveal an entity, and the same with other characters around.
TERM = r"\p{L}{3,}+"
TERM_INSIDE = r"(?<=[^\p{L}])\p{L}{3,}+(?=[^\p{L}])"


@dataclass(frozen=True)
class Disclosure:
    """``reach``: code points looked at on either side of an entity.
    ``contexts``: different surroundings in which a word has to be seen beside
    the entity before it counts as evidence.  ``generalise`` and ``remove``:
    shares of the entity's information from which a word is replaced by its
    kind or taken out."""

    reach: int = 48
    contexts: int = 3
    generalise: float = 0.7
    remove: float = 0.9


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)),
    )
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        # At most 255 after leading zeros.
        return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}$")
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.when(F.char_length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.char_length(digits).between(8, 15)
    return F.lit(True)


PLACES = "array<struct<start:int,end:int,match:string>>"


def located(text: Column, pattern: str, accept: Callable[[Column], Column]) -> Column:
    """Accepted matches of a pattern with their places, in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.  Texts without an accepted match are
    searched once only.
    """
    none = F.array().cast(PLACES)

    def place(matches: Column) -> Column:
        def walk(gaps: Column) -> Column:
            start = F.struct(F.lit(0).alias("i"), F.lit(0).alias("at"), none.alias("found"))

            def step(a: Column, m: Column) -> Column:
                begin = a["at"] + F.char_length(F.get(gaps, a["i"]))
                end = begin + F.char_length(m)
                this = F.array(F.struct(begin.alias("start"), end.alias("end"), m.alias("match")))
                found = F.when(accept(m), F.concat(a["found"], this)).otherwise(a["found"])
                return F.struct((a["i"] + 1).alias("i"), end.alias("at"), found.alias("found"))

            return F.aggregate(matches, start, step, lambda a: a["found"])

        return let(F.split(text, pattern), walk)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.exists(m, accept), place(m)).otherwise(none))


def base_spans(text: Column) -> Column:
    """All spans the patterns find: ``kind``, ``start``, ``end``, ``match``,
    by kind and then by place."""

    def of(kind: str) -> Column:
        found = located(text, PATTERNS[kind], lambda m: valid(kind, m))
        if HINTS[kind]:
            found = F.when(F.contains(text, F.lit(HINTS[kind])), found).otherwise(F.array().cast(PLACES))
        return F.transform(found, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["match"]))

    return F.concat(*map(of, PATTERNS))


def is_secret(match: Column) -> Column:
    """Whether a run of letters and digits looks drawn at random."""
    letters = F.char_length(F.regexp_replace(match, "[^A-Za-z]", ""))
    digits = F.char_length(F.regexp_replace(match, "[^0-9]", ""))
    return (letters >= 3) & (digits >= 3) & (F.size(F.array_distinct(F.split(match, ""))) >= 10)


def entity_spans(text: Column) -> Column:
    """:func:`base_spans` and then ``secret`` spans that don't overlap them."""

    def with_secrets(base: Column) -> Column:
        apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        secrets = F.filter(located(text, SECRET, is_secret), apart)
        return F.concat(base, F.transform(secrets, lambda s: F.struct(F.lit("secret").alias("kind"), s["start"], s["end"], s["match"])))

    return let(base_spans(text), with_secrets)


def common_part(kind: Column, match: Column) -> Column:
    """What an entity shares with others of its origin; secrets share nothing but their kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    part = F.when(kind == "email", F.lower(F.substring_index(match, "@", -1))).when(kind == "ip", F.substring_index(match, ".", 3))
    return F.concat_ws(":", kind, part.when(kind != "secret", F.substring(digits, 1, 6)))


def words_of(text: str | Column) -> Column:
    """The words of a text that may be terms, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def neighbours(docs: DataFrame, reach: int) -> DataFrame:
    """One row for each word within ``reach`` of an entity: ``_key``, ``entity``
    (its common part), ``term`` and ``context``, a hash of what surrounds the entity.  An entity
    without such words has one row with a null ``term``.  The first row of each
    text also has ``words``, all its different words."""
    entity = docs.select("_key", "_text", F.posexplode(entity_spans(F.col("_text"))).alias("_nth", "s"))
    # Texts are padded, so that a word at a window's edge is whole only if
    # another character stands on both its sides.
    padded = F.concat(F.lit(" "), "_text", F.lit(" "))
    left = F.greatest(F.lit(0), F.col("s.start") + 1 - reach)
    near = entity.select(
        "_key",
        F.when(F.col("_nth") == 0, F.array_distinct(words_of("_text"))).alias("words"),
        common_part(F.col("s.kind"), F.col("s.match")).alias("entity"),
        F.substring(padded, left + 1, F.col("s.start") + 1 - left).alias("before"),
        F.substring(padded, F.col("s.end") + 2, F.lit(reach)).alias("after"),
    ).withColumn("context", F.xxhash64("before", "after"))

    terms = F.concat(*[F.regexp_extract_all(side, F.lit(TERM_INSIDE), F.lit(0)) for side in ("before", "after")])
    near = near.select("_key", "entity", "context", "words", F.posexplode_outer(F.transform(terms, F.lower)).alias("_nth", "term"))
    return near.withColumn("words", F.when(F.coalesce("_nth", F.lit(0)) == 0, F.col("words"))).drop("_nth")


def revealing_terms(docs: DataFrame, limits: Disclosure) -> DataFrame:
    """Per ``_key`` the words of the text that disclose an entity of it:
    ``_terms`` with ``term`` and ``match``, wherever in the text they stand.

    With p(e) an entity's share of all words and p(e|t) the share of a word's
    occurrences that lie beside it, the word gives away
    1 - log p(e|t) / log p(e) of the entity's information.
    """
    found = materialize(neighbours(docs, limits.reach), "neighbours")
    near = found.where("term IS NOT NULL")
    pairs = (
        near.groupBy("entity", "term", "context")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "term")
        .agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
        .where(F.col("contexts") >= limits.contexts)
    )
    pairs = materialize(pairs, "pairs")
    corpus = docs.select(F.explode(F.regexp_extract_all(F.lower("_text"), F.lit(TERM), F.lit(0))).alias("term")).groupBy("term").agg(F.count("*").alias("seen"))
    entities = near.select("_key", "entity", "context").distinct().groupBy("entity").agg(F.count("*").alias("entity_seen"))
    n_words = docs.agg(F.sum(F.regexp_count("_text", F.lit(TERM)))).first()[0] or 0
    if n_words < 2:
        n_words = 2
    p_entity = F.least(F.col("entity_seen") / n_words, F.lit(0.5))
    p_beside = F.least(F.col("together") / F.col("seen"), F.lit(1.0))
    judged = (
        pairs.join(corpus, "term")
        .join(entities, "entity")
        .withColumn("disclosed", 1 - F.log(p_beside) / F.log(p_entity))
        .where(F.col("disclosed") >= limits.generalise)
        .select("entity", "term", F.when(F.col("disclosed") >= limits.remove, "removed").otherwise("term").alias("match"))
    )
    # An entity may have more terms the larger the corpus is.  Each text looks up
    # its own words, so it never gets terms that it doesn't have.
    own = found.select("_key", F.explode("words").alias("term")).distinct()
    holders = found.select("_key", "entity").distinct()
    present = own.join(materialize(judged, "judged"), "term").join(holders, ["_key", "entity"], "left_semi")
    return present.groupBy("_key").agg(F.collect_set(F.struct("term", "match")).alias("_terms"))


def term_spans(text: Column, terms: Column) -> Column:
    """Spans of all places where one of ``terms`` stands as a whole word."""

    def search(present: Column) -> Column:
        # A word that several entities ask for is removed if any of them wants that.
        removed = F.transform(F.filter(terms, lambda t: t["match"] == "removed"), lambda t: t["term"])
        places = located(text, TERM, lambda m: F.array_contains(present, F.lower(m)))

        def span(s: Column, gone: Column) -> Column:
            match = F.when(F.array_contains(gone, F.lower(s["match"])), "removed").otherwise("term")
            return F.struct(F.lit("term").alias("kind"), s["start"], s["end"], match.alias("match"))

        return let(F.array_intersect(present, removed), lambda gone: F.transform(places, lambda s: span(s, gone)))

    return let(F.array_intersect(F.transform(terms, lambda t: t["term"]), words_of(text)), search)


def annotate(docs: DataFrame, limits: Disclosure = Disclosure(), text_col: str = "text") -> DataFrame:
    """Adds ``personal``, the spans of personal data in each whole text.

    A span has ``kind`` (email, ip, card, phone, secret or term), ``start``, ``end``
    (exclusive, code points) and ``match``; spans come by kind and place.
    Terms never overlap the others.  A null text has no spans; repeated rows
    are annotated alike; all columns of ``docs`` stay, but for one named ``personal``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.xxhash64(F.sha2(text, 256)).alias("_key"), text.alias("_text"))
    terms = materialize(revealing_terms(keyed, limits), "terms")
    own = docs.withColumn("_key", F.xxhash64(F.sha2(text, 256))).withColumn("_base", entity_spans(text))

    def apart(t: Column) -> Column:
        return ~F.exists("_base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))

    spans = F.when(F.col("_terms").isNotNull(), term_spans(text, F.col("_terms")))
    kept = F.filter(F.coalesce(spans, F.array().cast("array<struct<kind:string,start:int,end:int,match:string>>")), apart)
    return own.join(terms, "_key", "left").withColumn("personal", F.concat("_base", kept)).drop("_key", "_base", "_terms")


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets.

    Removed terms leave nothing; overlapping spans give one mark, that of the
    first.  A null text stays null.
    """
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"], s["match"])))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(a: Column, s: Column) -> Column:
        mark = F.when((s["kind"] == "term") & (s["match"] == "removed"), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        before = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        new = F.concat(a["out"], before, mark)
        return F.struct(
            F.when(s["start"] >= a["at"], new).otherwise(a["out"]).alias("out"), F.greatest(a["at"], s["end"]).alias("at")
        )

    rest = lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.lit(2**31 - 1)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(by_place, start, step, rest))


def sanitise(docs: DataFrame, limits: Disclosure = Disclosure(), text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and revealing terms masked in the text.

    All other columns stay as they are.
    """
    return unboxed(annotate(boxed(docs, text_col), limits), docs.columns, {text_col: mask(F.col("text"), F.col("personal"))})
