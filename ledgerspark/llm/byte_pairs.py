"""Byte-pair encoding of texts to token ids, and decoding them again.

The merging is done by DuckDB inside each task. A recursive query holds one row
for each distinct word of the task. In every step the word's token positions are
joined with the merge table, and the leftmost pair of the lowest rank becomes
one token, until no pair of any word can be merged. Decoding joins the ids with
the vocabulary and puts the bytes together by an ordered aggregate.

The merge table comes from a file of ranks (one base64 token and its id a line),
whose size does not depend on the texts.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, chain, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Published with the ranks: contractions, then words, numbers and signs with a space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What a task holds at once: new distinct words, words of texts that wait for them, distinct words that it remembers,
# and tokens that it decodes.
NEW_WORDS = 60_000
HELD_WORDS = 3_000_000
KNOWN_WORDS = 250_000
DECODED_TOKENS = 1_000_000

# Every way to cut a token into two others. A merge is calm when no later merge with its token has a lower rank:
# then all places of the lowest pair can be merged in one step with the same result as one after the other.
MERGE_TABLE = """
CREATE TABLE IF NOT EXISTS merges AS
WITH cuts AS (
    SELECT first.id AS first, second.id AS second, whole.id AS id
    FROM (SELECT id, piece, unnest(range(2, len(piece), 2)) AS cut FROM vocabulary) whole
    JOIN vocabulary first ON first.piece = whole.piece[:cut]
    JOIN vocabulary second ON second.piece = whole.piece[cut + 1:]
), followed AS (
    SELECT part, min(id) AS next FROM (SELECT first AS part, id FROM cuts UNION ALL SELECT second, id FROM cuts) GROUP BY part
)
SELECT first * 4294967296 + second AS pair, id, coalesce(next > id, true) AS calm
FROM cuts LEFT JOIN followed ON part = id
"""

# The lowest pair of a word is found as one number: its id, whether it is calm, and its place, from high bits to low.
# In long words all places of the pair are merged at once: from each run of overlapping places, every second one.
ENCODE_WORDS = """
WITH RECURSIVE state(word, tokens) USING KEY (word) AS (
    SELECT word, tokens FROM new_words
    UNION
    SELECT word, CASE WHEN places IS NULL THEN tokens[:place - 1] || [id] || tokens[place + 2:]
        ELSE flatten(list_transform(places, lambda p, i: tokens[CASE WHEN i = 1 THEN 1 ELSE places[i - 1] + 2 END:p - 1] || [id]))
            || tokens[places[-1] + 2:] END
    FROM (
        SELECT *, CASE WHEN runs IS NOT NULL THEN
            list_filter(all_places, lambda p, i: (i - list_position(runs, p - i)) % 2 = 0) END AS places
        FROM (
            SELECT *, CASE WHEN all_places IS NOT NULL THEN list_transform(all_places, lambda p, i: p - i) END AS runs
            FROM (
                SELECT word, tokens, best >> 33 AS id, best & 4294967295 AS place,
                    CASE WHEN len(tokens) > 40 AND (best >> 32) & 1 = 1 THEN list_filter(range(1, len(tokens)), lambda p:
                        tokens[p] = tokens[best & 4294967295] AND tokens[p + 1] = tokens[(best & 4294967295) + 1]) END AS all_places
                FROM state JOIN (
                    SELECT word, min((merges.id << 33) | (calm::BIGINT << 32) | place) AS best
                    FROM (
                        SELECT word, unnest(tokens[:-2]) * 4294967296 + unnest(tokens[2:]) AS pair, unnest(range(1, len(tokens))) AS place
                        FROM state
                    ) positions JOIN merges USING (pair)
                    GROUP BY word
                ) lowest USING (word)
            )
        )
    )
)
SELECT tokens FROM state ORDER BY word
"""

DECODE_TOKENS = """
SELECT doc, unhex(string_agg(piece, '' ORDER BY place)) AS bytes
FROM tokens JOIN vocabulary USING (id)
GROUP BY doc ORDER BY doc
"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file by id; the ids must run from 0 without gaps."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(str.split, Path(path).read_text().splitlines())}
    return [ranks[rank] for rank in range(len(ranks))]


class Words(dict):
    """Numbers words in the order they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Coder:
    """Encodes and decodes in one task, with a private in-memory database."""

    def __init__(self, ranks: list[bytes]):
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        vocabulary = pa.table({"id": pa.array(range(len(ranks)), pa.int64()), "piece": [t.hex() for t in ranks]})
        self.database.register("given", vocabulary)
        self.database.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.of_byte = np.zeros(256, np.int64)
        for token, piece in enumerate(ranks):
            if len(piece) == 1:
                self.of_byte[piece[0]] = token

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in one array, and how many each word has."""
        encoded = [word.encode() for word in words]
        ends = np.cumsum([0, *map(len, encoded)])
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.of_byte[np.frombuffer(b"".join(encoded), np.uint8)])
        self.database.register("new_words", pa.table({"word": np.arange(len(words)), "tokens": tokens}))
        merged = self.database.sql(ENCODE_WORDS).to_arrow_table().column("tokens").combine_chunks()
        return merged.flatten().to_numpy().astype(np.int32), merged.value_lengths().to_numpy().astype(np.int64)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The token ids of each text. Each distinct word is merged once, as long as it is remembered."""
        self.database.execute(MERGE_TABLE)
        split = regex.compile(SPLIT_PATTERN).findall
        known = Words()
        tokens, lengths = np.empty(0, np.int32), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []
        held = 0
        for text in chain(texts, [None]):
            if text is not None:
                words = split(text)
                waiting.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                held += len(words)
                if len(known) - len(lengths) < NEW_WORDS and held < HELD_WORDS:
                    continue
            if len(known) > len(lengths):
                more = self._merge(list(islice(known, len(lengths), None)))
                tokens, lengths = np.r_[tokens, more[0]], np.r_[lengths, more[1]]
            starts = np.cumsum(lengths) - lengths
            for codes in waiting:
                many = lengths[codes]
                yield tokens[np.arange(many.sum()) + np.repeat(starts[codes] - (np.cumsum(many) - many), many)]
            waiting.clear()
            held = 0
            if len(known) > KNOWN_WORDS:
                known.clear()
                tokens, lengths = tokens[:0], lengths[:0]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids."""
        values, ends = ids.flatten().to_numpy(), np.cumsum(ids.value_lengths().to_numpy())
        owners = np.searchsorted(ends, np.arange(len(values)), side="right")
        texts = [bytearray() for _ in range(len(ids))]
        for start in range(0, len(values), DECODED_TOKENS):
            part = slice(start, start + DECODED_TOKENS)
            self.database.register("tokens", pa.table({"doc": owners[part], "place": np.arange(len(values[part])), "id": values[part]}))
            for doc, piece in self.database.execute(DECODE_TOKENS).fetchall():
                texts[doc] += piece
        return [bytes(text) for text in texts]


def encode(docs: DataFrame, ranks: list[bytes], decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)``: the token ids of each row's whole ``text``; a null or empty text has none.

    With ``decoded``, the same task decodes the ids again, and ``bytes`` holds the result.

    Each match of the split pattern is encoded by itself, and the strings of
    special tokens are ordinary text. A word's cost grows with the square of
    its length, so a run of 100,000 equal letters takes a minute or so.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: deque[int | None] = deque()

        def texts() -> Iterator[str]:
            for batch in batches:
                for name, text in zip(batch.column("doc_id"), batch.column("text")):
                    names.append(name.as_py())
                    yield text.as_py() or ""

        coder = Coder(ranks)
        for group in batched(coder.encode(texts()), 200):
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, group)]), pa.int32()), np.concatenate(group))
            columns = {"doc_id": pa.array([names.popleft() for _ in group], pa.int64()), "ids": ids}
            if decoded:
                columns["bytes"] = pa.array(coder.decode(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>" + ", bytes binary" * decoded)


def decode(encoded: DataFrame, ranks: list[bytes]) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``bytes`` that the ids stand for; null ids have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(ranks)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                texts = coder.decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, bytes binary")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of its ids and of the decoded text.

    ``tokenizer_dir`` holds the rank file; the environment variable
    ``TOKENIZER_DIR`` names it otherwise.
    """
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for each row of ``docs``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
