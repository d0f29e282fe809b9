"""Phrases whose words stand together more often than chance would have it.

Every phrase of up to five words is counted exactly, per language. First each
task writes its texts as word numbers of its own, in chunks of bounded size, with
the words they stand for. The words that are frequent over all texts get common
numbers, and each chunk is translated by a table of just its own words, so no
task holds the whole vocabulary. Then phrases are counted length by length in
counting quotient filters, which are merged over all chunks. A phrase can only be
frequent if both phrases one word shorter are, so few long ones are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm import quotient_filter
from ledgerspark.llm.tables import look_up, read_table, stored

MAX_WORDS = 5
LEAST_COUNT = 100
BEST = 2_000
# Words that a chunk gathers before it is written, and bytes of a text that are split at once.
CHUNK_WORDS = 2_000_000
SPLIT_BYTES = 4_000_000
# Filter entries that are merged in one group, about.
GROUP_ENTRIES = 2_000_000
# Size of the table that tells which shorter phrases are frequent: 2**25 bits, 4 MB.
MARK_BITS = 25
# Bits of one row of that table.
BUCKET = 32_768

_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")
_GAP, _BREAK = 0, 1


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self) -> None:
        super().__init__({b"": _GAP, b"\n": _BREAK})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered(text: bytes, numbers: dict[bytes, int]) -> np.ndarray:
    """The numbers of a text's words in order, with breaks between its pieces and at its end."""
    text, parts, start = text.translate(_NORMAL), [], 0
    while start < len(text):
        end = text.find(b" ", start + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        words = text[start:end].replace(b"\n", b" \n ").split(b" ")
        parts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
        start = end + 1
    found = np.concatenate([*parts, np.array([_BREAK], np.uint32)])
    return found[found != _GAP]


def _number_texts(docs: DataFrame) -> DataFrame:
    """``(chunk, lang, words, counts, numbers)``: texts as word numbers, with the words and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
        held, task, written = 0, TaskContext.get().partitionId(), count()

        def chunks() -> Iterator[pa.RecordBatch]:
            for lang, (known, parts) in waiting.items():
                numbers = np.concatenate(parts)
                counts = np.bincount(numbers, minlength=len(known))[2:]
                yield pa.RecordBatch.from_pydict({
                    "chunk": [(task << 32) + next(written)], "lang": [lang], "words": pa.array([list(known)[2:]], pa.list_(pa.binary())),
                    "counts": pa.array([counts], pa.list_(pa.int64())), "numbers": [numbers.tobytes()]})
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column("lang"), batch.column("text")):
                known, parts = waiting.setdefault(lang.as_py(), (_Numbers(), []))
                parts.append(numbered(text.as_py(), known))
                held += len(parts[-1])
                if held > CHUNK_WORDS:
                    yield from chunks()
                    held = 0
        yield from chunks()

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    return stored(texts.mapInArrow(run, "chunk long, lang string, words array<binary>, counts array<long>, numbers binary"), "numbered-texts")


def _frequent_words(words: DataFrame, least_count: int) -> DataFrame:
    """``(lang, word, a, id)``: the words found often enough, numbered from 1 without gaps."""
    counts = words.groupBy("lang", "word").agg(F.sum("count").alias("a")).filter(F.col("a") >= least_count)
    # Rows are numbered within each partition first, and the partitions' sizes make these numbers dense.
    placed = stored(counts.withColumn("at", F.monotonically_increasing_id()), "frequent-words")
    partition = F.shiftright("at", 33)
    sizes = placed.groupBy(partition.alias("partition")).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    row = F.dense_rank().over(Window.partitionBy("partition").orderBy("at"))
    return stored(placed.withColumn("partition", partition).withColumn("row", row).join(before, "partition")
                  .select("lang", "word", "a", (F.col("before") + F.col("row")).alias("id")), "frequent-words")


def _translate(texts: DataFrame, words: DataFrame, frequent: DataFrame, totals: DataFrame) -> DataFrame:
    """``(lang, n, ids)``: every chunk in common word numbers, 0 for breaks and words that are not frequent."""
    common = words.join(frequent.select("lang", "word", "id"), ["lang", "word"], "left").fillna(0, "id")
    table = common.groupBy("chunk").agg(F.collect_list("place").alias("places"), F.collect_list("id").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, n, numbers, places, ids in zip(*batch.columns):
                numbers = np.frombuffer(numbers.as_py(), np.uint32)
                common = np.zeros(int(numbers.max()) + 1, np.uint32)
                common[places.values.to_numpy() + 2] = ids.values.to_numpy()
                found = common[numbers]
                found = found[np.r_[True, (found[1:] != 0) | (found[:-1] != 0)]]
                yield pa.RecordBatch.from_pydict({"lang": [lang.as_py()], "n": [n.as_py()], "ids": [found.tobytes()]})

    joined = texts.select("chunk", "lang", "numbers").join(table, "chunk").join(totals, "lang")
    return stored(joined.select("lang", "n", "numbers", "places", "ids").mapInArrow(run, "lang string, n long, ids binary"), "common-texts")


def _marks(grams: DataFrame) -> np.ndarray:
    """A table of bits with those set that the phrases' hashes point to; its size does not depend on their number."""
    place = F.col("mark") + 1
    rows = grams.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((2**MARK_BITS // BUCKET, BUCKET // 8), np.uint8)
    for row in rows.toLocalIterator():
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def _mark(columns: list[np.ndarray]) -> np.ndarray:
    return (quotient_filter.hashed(columns) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _count(texts: DataFrame, length: int, bits: int, slices: int, least_count: int, marks: np.ndarray | None) -> DataFrame:
    """``(lang, n, key, a, mark)``: the phrases of ``length`` words found often enough; ``key`` holds four bytes per word number."""

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, n, ids in zip(*batch.columns):
                ids = np.frombuffer(ids.as_py(), np.uint32)
                size = max(0, len(ids) - length + 1)
                here = np.logical_and.reduce([ids[i:i + size] != 0 for i in range(length)])
                if marks is not None:
                    mark = _mark([ids[i:i + size + 1] for i in range(length - 1)]) if size else np.zeros(1, np.int64)
                    frequent = (marks[mark >> 3] >> (mark & 7).astype(np.uint8)) & 1 == 1
                    here &= frequent[:-1] & frequent[1:]
                at = np.flatnonzero(here)
                columns, counts = quotient_filter.combine(quotient_filter.exchange([ids[at + i] for i in range(length)], bits))
                slice_of = columns[0].astype(np.int64) * slices >> bits
                ends = np.r_[np.flatnonzero(np.diff(slice_of)) + 1, len(slice_of)]
                rows, start = [], 0
                for end in ends[ends > 0]:
                    parts = quotient_filter.to_bytes([column[start:end] for column in columns], counts[start:end])
                    rows.append({"lang": lang.as_py(), "n": n.as_py(), "slice": int(slice_of[start]), "entries": int(end - start), "parts": parts})
                    start = end
                yield pa.RecordBatch.from_pylist(rows, _FILTERS)

    def merge(group: pa.Table) -> pa.Table:
        found = [quotient_filter.from_bytes(parts.as_py(), entries.as_py()) for parts, entries in zip(group["parts"], group["entries"])]
        columns = [np.concatenate([entries[i] for entries, _ in found]) for i in range(length)]
        columns, counts = quotient_filter.combine(columns, np.concatenate([counts for _, counts in found]))
        often = counts >= least_count
        columns = quotient_filter.exchange([column[often] for column in columns], bits)
        keys = np.stack(columns, axis=1).astype(">u4")
        size = len(keys)
        return pa.table({
            "lang": pa.array([group["lang"][0].as_py()] * size, pa.string()), "n": pa.array([group["n"][0].as_py()] * size, pa.int64()),
            "key": pa.array([key.tobytes() for key in keys], pa.binary()), "a": pa.array(counts[often], pa.int64()), "mark": pa.array(_mark(columns), pa.int64())})

    counted = texts.mapInArrow(filters, "lang string, n long, slice int, entries long, parts array<binary>")
    return stored(counted.groupBy("lang", "slice").applyInArrow(merge, "lang string, n long, key binary, a long, mark long"), f"phrases-{length}")


_FILTERS = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("slice", pa.int32()), ("entries", pa.int64()), ("parts", pa.list_(pa.binary()))])


def _scored(grams: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts at their weakest cut, without those that a longer phrase explains."""
    words = F.octet_length("key") / 4
    phrases = grams.filter(words > 1)

    def part(start: int | str, words: str) -> F.Column:
        return F.expr(f"substring(key, 4 * ({start}) + 1, 4 * ({words}))")

    size = "octet_length(key) div 4"
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), words.cast("int") - 1))).withColumns(
        {"first": part(0, "k"), "rest": part("k", f"{size} - k")})
    for name, count in (("first", "l"), ("rest", "r")):
        asked = cuts.groupBy(name).agg(F.count("*").alias("asked"))
        cuts = look_up(cuts, asked.join(grams.select(F.col("key").alias(name), F.col("a").alias(count)), name), name)
    exact = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")}
    cuts = cuts.withColumns({"above": exact["a"] * exact["n"] * 1000, "below": exact["l"] * exact["r"]})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    longer = phrases.filter(words > 2).select(F.explode(F.array(part(0, f"{size} - 1"), part(1, f"{size} - 1"))).alias("key"), F.col("a").alias("longer"))
    return (
        cuts.groupBy("lang", "n", "key", "a").agg(weakest)
        .join(longer.groupBy("key").agg(F.max("longer").alias("longer")), "key", "left")
        .filter("longer IS NULL OR longer < a").select("lang", "n", "key", "a", "cut.*")
    )


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of two to five words: ``lang, rank, phrase, a, l, r, n, score``.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty). A to Z count as
    lower case. Phrases do not reach over ``. , ; : ! ?`` or line breaks, and
    words end at spaces and tabs.

    A phrase that occurs ``a`` times, at least ``least_count``, is cut in two
    parts that occur ``l`` and ``r`` times among the language's ``n`` words. Its
    score is ``1000 * a * n / (l * r)``, rounded down, at the cut where that is
    lowest (ties: the first). A phrase that only ever occurs within one longer
    phrase is left out. Ranks are by score, ``a`` and text. Repeated rows count
    as often as they occur.
    """
    texts = _number_texts(docs)
    words = texts.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "entry")).select(
        "chunk", "lang", "place", F.col("entry.words").alias("word"), F.col("entry.counts").alias("count"))
    totals = stored(texts.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n")), "word-totals")
    frequent = _frequent_words(words, least_count)
    size, total = frequent.count(), totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    slices = 1 << max(0, (total // GROUP_ENTRIES).bit_length())
    bits = min(32, max(size.bit_length(), slices.bit_length()))
    common = _translate(texts, words, frequent, totals)
    grams = frequent.join(totals, "lang").select("lang", "n", F.unhex(F.lpad(F.hex("id"), 8, "0")).alias("key"), "a")
    marks = None
    for length in range(2, MAX_WORDS + 1):
        found = _count(common, length, bits, slices, least_count, marks)
        grams = grams.unionByName(found.drop("mark"))
        marks = _marks(found)
    order = [F.desc("score"), F.desc("a")]
    # Ties at the limit are settled by the text, which is put together only now.
    top = _scored(stored(grams, "phrases")).withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    top = stored(top, "best-phrases")
    word_at = F.posexplode(F.transform(F.sequence(F.lit(0), (F.octet_length("key") / 4 - 1).cast("int")), lambda i: F.conv(
        F.hex(F.substring("key", 4 * i + 1, F.lit(4))), 16, 10).cast("long"))).alias("place", "id")
    named = top.select("key", word_at).join(frequent.select("id", F.col("word").cast("string").alias("word")), "id").groupBy("key").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda entry: entry["word"]), " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return top.join(named, "key").withColumn("rank", rank).filter(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
