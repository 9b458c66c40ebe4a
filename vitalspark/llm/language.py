"""Labels the language of texts, also where it changes inside one.

Ranges of code points tell a word's script, which narrows the languages it may
belong to.  Hashed letter sequences give each word a log-likelihood in each of
these, and the best sequence of labels (Viterbi, with a price for every change
of language) splits the text into spans.  The likelihoods are counted from
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# Scripts and the first code points of their ranges; what lies between two
# entries belongs to the earlier one.  Rare scripts share "other".
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"),
    (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
    (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"),
)
RANGES = np.array([start for start, _ in SCRIPTS])
NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF = np.array([NAMES.index(name) for _, name in SCRIPTS])
# Hashed sequences of two to so many characters, a word's edges included.
LONGEST = 4
# A language counts as written in a script from this share of its words on.
SCRIPT_SHARE = 0.01


@dataclass(frozen=True)
class Model:
    """``table``: log-likelihood per hashed sequence and language; ``written``:
    per script and language whether the one is used for the other."""

    languages: tuple[str, ...]
    table: np.ndarray
    written: np.ndarray


class Reader:
    """Splits texts into runs of letters and hashes their sequences."""

    def __init__(self, buckets: int):
        self.buckets = np.uint64(buckets)
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per word its first place, length and script; per letter its buckets.

        Places count letters only, so words lie one after the other.
        """
        codes = np.frombuffer(f" {(text or '').lower()}   ".encode("utf-32-le", "replace"), dtype="<u4")
        letter = self.letter[codes]
        at = np.flatnonzero(letter)
        first = np.flatnonzero(~letter[at - 1])
        size = np.diff(np.append(first, len(at)))
        script = SCRIPT_OF[np.searchsorted(RANGES, codes[at[first]], side="right") - 1]
        codes = np.where(letter, codes, 32).astype(np.uint64)
        # Each sequence starts at the character before a letter.
        name = codes[at - 1]
        buckets = np.empty((LONGEST - 1, len(at)), dtype=np.int64)
        for k in range(LONGEST - 1):
            name = (name * np.uint64(0x9E3779B97F4A7C15)) ^ codes[at + k]
            mixed = (name * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
            buckets[k] = mixed % self.buckets
        return first, size, script, buckets


def fit(labelled: DataFrame, per_language: int = 5000, buckets: int = 1 << 16, text_col: str = "text", label_col: str = "lang") -> Model:
    """Counts letter sequences per language.

    Of a language with more than ``per_language`` texts, about that many are
    used, drawn by the hash of the text.  Null texts and labels are left out.
    What reaches the driver is bounded by ``buckets`` times the languages.
    """
    text, label = F.col(text_col), F.col(label_col)
    known = labelled.where(text.isNotNull() & label.isNotNull()).select(text.alias("text"), label.alias("lang"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return Model((), np.zeros((buckets, 0), dtype=np.float32), np.zeros((len(NAMES), 0), dtype=bool))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, min(1.0, per_language / n)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = Reader(buckets)
        seen = np.zeros((len(languages), buckets + len(NAMES)), dtype=np.int64)
        for b in batches:
            for t, lang in zip(b.column(0), b.column(1), strict=True):
                _, _, script, found = read(t.as_py())
                row = seen[languages.index(lang.as_py())]
                np.add.at(row, found.ravel(), 1)
                np.add.at(row, buckets + script, 1)
        lang, place = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(seen[lang, place])], names=["lang", "place", "n"])

    counts = drawn.mapInArrow(count, "lang long, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros((buckets + len(NAMES), len(languages)))
    seen[np.asarray(counts["place"]), np.asarray(counts["lang"])] = np.asarray(counts["n"])
    grams, scripts = seen[:buckets], seen[buckets:]
    table = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * buckets))
    return Model(languages, table.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


class Labeller:
    """Splits texts into spans of one language each."""

    def __init__(self, model: Model, switch: float):
        self.model, self.switch = model, switch
        self.read = Reader(len(model.table))

    def _path(self, scores: np.ndarray) -> np.ndarray:
        n, m = scores.shape
        best = int(scores.sum(axis=0).argmax())
        # A change pays off only if some stretch favours another language by
        # more than its price; most texts have no such stretch.
        gain = np.cumsum(scores - scores[:, best : best + 1], axis=0)
        low = np.minimum.accumulate(np.vstack([np.zeros(m), gain[:-1]]), axis=0)
        if (gain - low).max() <= self.switch:
            return np.full(n, best)
        back = np.empty((n, m), dtype=np.int32)
        own, value = np.arange(m), scores[0]
        for t in range(1, n):
            top = int(value.argmax())
            moved = value[top] - self.switch
            back[t] = np.where(value >= moved, own, top)
            value = np.maximum(value, moved) + scores[t]
        path = np.empty(n, dtype=np.int64)
        path[-1] = value.argmax()
        for t in range(n - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path

    def __call__(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Main language, its share of the letters, and the spans in words."""
        first, letters, script, buckets = self.read(text)
        if not len(first) or not self.model.languages:
            return UNKNOWN, 0.0, []
        table = self.model.table
        likely = table[buckets[0]]
        for found in buckets[1:]:
            likely += table[found]
        # Overlapping sequences repeat the same evidence.
        scores = np.add.reduceat(likely, first, axis=0).astype(np.float64) / (LONGEST - 1)
        scores -= scores.max(axis=1, keepdims=True)
        written = self.model.written[script]
        # A script nobody writes tells nothing.
        scores = np.where(written, scores, scores.min(axis=1, keepdims=True) - self.switch) * written.any(axis=1, keepdims=True)
        path = self._path(scores)
        names = self.model.languages
        share = np.bincount(path, weights=letters, minlength=len(names)) / letters.sum()
        edges = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
        spans = [{"lang": names[path[a]], "first_word": a, "n_words": b - a} for a, b in zip(edges, edges[1:])]
        main = int(share.argmax())
        return names[main], float(share[main]), spans


def label(docs: DataFrame, model: Model, switch: float = 12.0, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``lang_score`` and ``lang_spans`` to ``docs``.

    ``switch`` is the price of a change of language in units of log-likelihood.
    The label is the language with most letters, the score its share of them;
    spans have ``lang``, ``first_word`` and ``n_words``, counted over runs of
    letters.  Null texts and texts without a letter are ``und``
    with score 0 and no spans.  Only the text is looked at; other columns stay,
    but for earlier ones of the three names.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    columns = ["lang_pred", "lang_score", "lang_spans"]
    kept = docs.drop(*columns)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    schema = f"{fields}, lang_pred string, lang_score double, lang_spans array<struct<lang:string,first_word:int,n_words:int>>"
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = Labeller(sent.value, switch)
        for b in batches:
            names, scores, found = zip(*(labeller(t.as_py()) for t in b.column(text_col)), strict=True) if b.num_rows else ((), (), ())
            new = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(found, spans)]
            yield pa.RecordBatch.from_arrays([*b.columns, *new], names=[*b.schema.names, *columns])

    return kept.mapInArrow(predict, schema)
