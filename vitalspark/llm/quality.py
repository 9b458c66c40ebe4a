"""Rule-based document quality with verdicts on whole hosts.

Each text is measured on its own; failures are then summed per host, and the
host's failure rate is shrunk towards that of all hosts with a beta prior
fitted to them, so that a few bad documents don't condemn a small host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.tables import WORD, let, words
from vitalspark.session import materialize

# Words of a window whose repetition counts.
WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rules:
    """A text fails below ``min_words`` words or with more than ``max_repeated``
    percent of them in repeated windows; a host fails if its shrunk failure
    rate exceeds ``max_host_rate``."""

    min_words: int = 10
    max_repeated: int = 20
    max_host_rate: float = 0.8


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more in the text."""

    def named(w: Column) -> Column:
        # A window goes by the hash of its words.
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def again(h: Column) -> Column:
        in_order = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            twice = lambda x, k: F.get(o, k + 1)["h"].eqNullSafe(x["h"]) | F.get(o, k - 1)["h"].eqNullSafe(x["h"])
            return F.array_sort(F.transform(F.filter(o, twice), lambda x: x["i"]))

        return let(in_order, starts)

    def union(starts: Column) -> Column:
        # Each window adds the words from the end of the one before.
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(starts, none, add, lambda a: a["n"])

    def count(h: Column) -> Column:
        # Most texts repeat nothing, which a set of the hashes shows.
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(union(again(h)))

    return F.when(F.size(tokens) < WINDOW + 1, 0).otherwise(let(let(tokens, named), count)).cast("long")


def measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per document the host and the figures that the rules judge."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    tokens = docs.select(
        F.col(id_col),
        F.col(host_col).alias("host"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.char_length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again"))).alias("_w"),
    )
    return tokens.select(
        id_col, "host", F.col("_w.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("_w.again").alias("n_repeat_words")
    )


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host its documents, failures and shrunk failure ``rate``.

    The beta prior has the mean and, by the method of moments, the spread of
    the hosts' own rates; a host of n documents counts n against the prior's
    weight.  If rates differ less than chance alone explains, all hosts get
    nearly the common rate.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.count_if("base_failed").alias("failed"))
    hosts = materialize(hosts, "hosts")
    own = F.col("failed") / F.col("n")
    mean, spread, chance = hosts.agg(
        F.sum("failed") / F.sum("n"), F.var_pop(own), F.avg(1 / F.col("n"))
    ).first()
    mean = mean or 0.0
    # Variance of observed rates: the prior's own and binomial noise.
    noise = mean * (1 - mean) * (chance or 0.0)
    true = max((spread or 0.0) - noise, 1e-6)
    weight = max(mean * (1 - mean) / true - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge(
    docs: DataFrame, rules: Rules = Rules(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Measures, own verdict and final verdict of every document.

    Returns ``id_col``, ``host``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``host_rate`` and
    ``kept``.  A null text has no words and fails.  Documents without a host
    form a host of their own.  Repeated rows count each; an empty table gives
    an empty result.
    """
    failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated * F.col("n_words")
    )
    measured = materialize(measures(docs, id_col, text_col, host_col).withColumn("base_failed", failed), "measures")
    rates = materialize(host_rates(measured).select(F.col("host").alias("_host"), F.col("rate").alias("host_rate")), "host-rates")
    return (
        measured.join(rates, F.col("host").eqNullSafe(F.col("_host")), "left")
        .drop("_host")
        .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= rules.max_host_rate))
    )
