"""Quality rules whose cutoffs are certified on labelled documents.

Each rule rejects a document when one of its rates lies above a cutoff. Cutoffs
are chosen for each stratum of documents from fixed candidates, on a holdout of
documents labelled good or bad. A candidate is certified when an exact binomial
test shows that it rejects no more than a stated part of the good documents. The
tests share the allowed chance of error between all strata and rules, so all
certified cutoffs hold at once. A rule's candidates need no share each: they are
tested from the loosest to the strictest up to the first failure. Of the
certified ones the one that best separates bad from good is used; without any,
the rule rejects nothing in that stratum.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table
from ledgerspark.llm.words import WHITE_SPACE, window_hashes, word_hashes

# Part of the good documents that all rules together may reject in a stratum, and the chance that any of it is exceeded.
FALSE_REJECTION = 0.05
ERROR_CHANCE = 0.05
# Each rule's rate, per word unless stated.
RULES = {
    "symbols": "try_divide(n_symbols, n_words)",
    "exclamations": "try_divide(n_exclamations, n_words)",
    "repeats": "try_divide(n_repeat_words, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
}
CUTOFFS = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

_SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_lines")


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``_COUNTS`` for one whole text."""
    if not text:
        return (0,) * len(_COUNTS)
    words = word_hashes(text)
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    windows = window_hashes(words, 8)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(windows):
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        again = order[np.r_[same, False] | np.r_[False, same]]
        repeated += np.bincount(again, minlength=len(repeated)) - np.bincount(again + 8, minlength=len(repeated))
    inside = text.translate(None, WHITE_SPACE)
    return (len(words), len(inside.decode("utf-8", "replace")), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), int((np.cumsum(repeated) > 0).sum()), text.count(b"!"), len(lines))


def measure(docs: DataFrame) -> DataFrame:
    """``(doc_id, stratum, counts...)`` of every row; the stratum is the row's ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [text_counts(text.as_py()) for text in batch.column("text").cast(pa.binary())]
            columns = np.array(counts, np.int64).reshape(-1, len(_COUNTS)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *map(pa.array, columns)],
                                             ["doc_id", "stratum", *_COUNTS])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("stratum"),
                         F.col("text").cast("string").alias("text"))
    return source.mapInArrow(count, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in _COUNTS))


def binomial_tail(most: int, trials: int, chance: float) -> float:
    """The probability of ``most`` successes or fewer, summed from the largest term down."""
    if most >= trials:
        return 1.0
    term = exp(lgamma(trials + 1) - lgamma(most + 1) - lgamma(trials - most + 1) + most * log(chance) + (trials - most) * log1p(-chance))
    total = 0.0
    for successes in range(most, -1, -1):
        total += term
        term *= successes * (1 - chance) / ((trials - successes + 1) * chance)
        if successes < trials * chance and term < total * 1e-17:
            break
    return min(total, 1.0)


def certified_cutoffs(measured: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
                      error_chance: float = ERROR_CHANCE) -> DataFrame:
    """``(stratum, rule, cutoff)`` for every rule that may reject documents of a stratum.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); rows with
    other values, and documents that fail the base rules, are not counted.
    """
    rates = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.expr(rate).alias("rate")) for name, rate in RULES.items())))
    above = F.transform(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: F.struct(cutoff.alias("cutoff"), (F.col("of.rate") > cutoff).alias("rejected")))
    known = measured.filter(~base_failed()).join(labels.select("doc_id", "quality").filter("quality IN (0, 1)"), "doc_id")
    counted = (
        known.select("stratum", "quality", rates.alias("of")).select("stratum", "quality", "of.rule", F.explode(above).alias("test"))
        .groupBy("stratum", "rule", "test.cutoff")
        .agg(F.count_if(F.expr("quality = 1")).alias("good"), F.count_if(F.expr("quality = 0")).alias("bad"),
             F.count_if(F.expr("quality = 1 AND test.rejected")).alias("good_rejected"),
             F.count_if(F.expr("quality = 0 AND test.rejected")).alias("bad_rejected"))
    )
    allowed = false_rejection / len(RULES)

    @F.pandas_udf("double")
    def tail(most: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(k), int(n), allowed) for k, n in zip(most, trials)], dtype=float)

    # A stricter cutoff never rejects fewer documents, so those up to the first failure are just those that pass.
    tested = (counted.withColumn("chance", tail("good_rejected", "good"))
              .withColumn("sequences", F.count("*").over(Window.partitionBy()) / len(CUTOFFS)))
    gain = F.col("bad_rejected") / F.greatest("bad", F.lit(1)) - F.col("good_rejected") / F.col("good")
    best = Window.partitionBy("stratum", "rule").orderBy(F.desc("gain"), F.desc("cutoff"))
    return (
        tested.filter((F.col("good") > 0) & (F.col("chance") <= error_chance / F.col("sequences"))).withColumn("gain", gain)
        .filter("gain > 0").withColumn("place", F.row_number().over(best)).filter("place = 1").select("stratum", "rule", "cutoff")
    )


def base_failed() -> Column:
    """Too short, or more than 30 % of the words in repeated windows of eight words."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of every row of ``docs``, with ``base_failed`` and ``kept``.

    Reads ``doc_id``, ``lang`` and ``text``. A null or blank text counts
    nothing and fails. A null ``lang`` is a stratum of its own. Without labels,
    the base rules alone decide.
    """
    measured = measure(docs).checkpoint()
    cutoffs = certified_cutoffs(measured, labels).groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    limits = cutoffs.select(F.col("stratum").alias("of"), *(F.col(rule).alias(f"most_{rule}") for rule in RULES))
    rejected = F.lit(False)
    for rule, rate in RULES.items():
        rejected = rejected | F.coalesce(F.expr(rate) > F.col(f"most_{rule}"), F.lit(False))
    kept = F.when(F.col("base_failed"), False).otherwise(~rejected)
    judged = measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left").withColumn("base_failed", base_failed())
    return judged.withColumn("kept", kept).select("doc_id", *_COUNTS[:5], "base_failed", "kept", "stratum")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document, by cutoffs certified on the labelled ones."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
