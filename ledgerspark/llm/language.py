"""Language identification by rank-order profiles.

A language's profile lists its most frequent character n-grams (one to three
characters, with word edges) in order. A document's own list is compared with
every profile: each n-gram counts by how far it is out of place. The language
with the smallest total distance is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

PROFILE_SIZE = 400
UNDETERMINED = "und"

_EDGE = 1  # stands for everything between words; not a letter itself
_SHIFT = np.uint64(21)  # bits of a code point
# N-grams gathered before they are counted.
_PENDING = 1_000_000


@lru_cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> np.ndarray:
    """Every n-gram of a text's lower-cased words as one number each; empty when it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.r_[np.uint32(_EDGE), np.where(_letters()[codes], codes, np.uint32(_EDGE)), np.uint32(_EDGE)].astype(np.uint64)
    inside = codes != _EDGE
    keep = inside.copy()
    keep[1:] |= inside[:-1]
    codes, inside = codes[keep], inside[keep]
    if not codes.size:
        return codes
    if inside[0]:
        codes, inside = np.r_[np.uint64(_EDGE), codes], np.r_[False, inside]
    pairs = (codes[:-1] << _SHIFT) | codes[1:]
    triples = (pairs[:-1] << _SHIFT) | codes[2:]
    return np.concatenate([codes[inside], pairs, triples[inside[1:-1]]])


def _counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with how often each occurs."""
    order = np.argsort(values, kind="stable") if counts is not None else None
    values = np.sort(values) if order is None else values[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    if order is None:
        return values[starts], np.diff(np.r_[starts, len(values)])
    return values[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


def ranked(text: str | None, size: int) -> np.ndarray:
    """A text's most frequent n-grams, most frequent first, ties by code."""
    grams, counts = _counted(ngrams(text))
    return grams[np.argsort(-counts, kind="stable")[:size]]


@dataclass(frozen=True)
class Profiles:
    """Learned languages and, sorted by n-gram, every entry of their profiles: n-gram, language and rank."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness: 1 for an equal order, 0 for nothing in common."""
        own = ranked(text, self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        first, last = np.searchsorted(self.grams, own, "left"), np.searchsorted(self.grams, own, "right")
        many = last - first
        entries = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
        # An n-gram that a profile lacks counts as ``size`` out of place; each one that it has comes closer.
        closer = self.size - np.abs(self.ranks[entries] - np.repeat(np.arange(len(own)), many))
        closeness = np.bincount(self.owners[entries], closer, len(self.languages))
        best = int(closeness.argmax())
        return self.languages[best], float(closeness[best]) / (self.size * len(own))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles from every row of ``labelled`` that has a ``lang``; n-grams are counted over whole texts.

    Counts are summed in each task first, so a language that holds most of the
    texts adds no load to one task. Ties between n-grams go to the smaller code.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        pending: dict[str, list[np.ndarray]] = {}
        waiting = 0

        def settle() -> None:
            for lang, parts in pending.items():
                grams, counts = _counted(np.concatenate(parts))
                if lang in totals:
                    old = totals[lang]
                    grams, counts = _counted(np.r_[old[0], grams], np.r_[old[1], counts])
                totals[lang] = grams, counts
            pending.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                grams = ngrams(text.as_py())
                pending.setdefault(lang.as_py(), []).append(grams)
                waiting += len(grams)
                if waiting > _PENDING:
                    settle()
                    waiting = 0
        settle()
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "gram", "n"])

    texts = labelled.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = texts.filter("lang IS NOT NULL AND text IS NOT NULL").mapInArrow(count, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < size))
    found = top.select("lang", "gram", "rank").toPandas()
    languages, owners = np.unique(found["lang"].to_numpy(str), return_inverse=True)
    grams = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams, kind="stable")
    return Profiles(languages.tolist(), grams[order], owners[order], found["rank"].to_numpy(np.int64)[order], size)


def prediction(text: Column, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` of a text, in one column that is worked out once per row."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(text) for text in texts], columns=["lang_pred", "score"])

    # Spark may repeat a deterministic function wherever its result is used.
    return predict.asNondeterministic()(text.cast("string"))


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), which replace columns of those names.

    Only ``text`` is read. A text that is null or has no letter is ``und`` with
    score 0, and so is every text when no language was learned. Ties go to the
    first language by name.
    """
    found = docs.drop("lang_pred", "score").withColumn("lang_pred", prediction(F.col("text"), profiles))
    return found.withColumns({"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.filter(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).select(
        "doc_id", "held_out", "lang_pred", "score")
