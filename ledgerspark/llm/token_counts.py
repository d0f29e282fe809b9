"""Token counts under a unigram model, with words sharing their prefixes in a trie.

The best segmentation of a word depends, at every character, only on the best
segmentations of its prefixes. Distinct words are therefore inserted in a trie,
and each node's forward score (the best log probability of any segmentation that
ends there) and its token count are computed once for all words that pass through.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
WORD_START = "▁"
# Distinct words whose counts a task keeps from one batch of texts to the next.
MAX_WORDS = 1_000_000
# Longest path of the trie that is held; the start of a longer word is not shared with the next word.
MAX_DEPTH = 10_000


def read_pieces(path: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces.

    The file gives an order of frequency but no probabilities; those of Zipf's
    law are taken. Control and byte pieces are left out.
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class Trie:
    """The trie of all words, walked one word after the other.

    Only the path to the last word is held. A word goes on from the prefix that it
    shares with the last one, so in sorted order every node is scored once.

    A node is ``(score, -tokens, ending)``. Its ``ending`` is the longest end of the
    prefix that begins a piece. It holds every piece that ends at the node, so these
    are looked up once for all nodes with the same ending.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.rare = min(pieces.values(), default=0.0) - 10.0
        self.beginnings = {piece[:length] for piece in pieces for length in range(len(piece) + 1)} | {""}
        self.steps: dict[str, tuple[str, list[tuple[int, float, int]]]] = {}
        self.word, self.path = "", [(0.0, 0, "")]

    def count(self, word: str) -> int:
        """Tokens of the word's best segmentation; of equally good ones, the one with fewer tokens.

        A character that no piece covers costs one token for each of its bytes.
        """
        shared = 0
        for old, new in zip(self.word, word):
            if old != new:
                break
            shared += 1
        path, steps = self.path, self.steps
        del path[shared + 1:]
        for character in word[shared:]:
            text = path[-1][2] + character
            if text not in steps:
                steps[text] = self._step(text)
            ending, last_tokens = steps[text]
            path.append((*max([(path[-length][0] + score, path[-length][1] - tokens) for length, score, tokens in last_tokens]), ending))
            if len(path) > MAX_DEPTH:
                del path[1:-self.longest]
        tokens = -path[-1][1]
        self.word = word
        if len(word) >= MAX_DEPTH:
            self.word = ""
            del path[1:]
        return tokens

    def _step(self, text: str) -> tuple[str, list[tuple[int, float, int]]]:
        """The ending of a node whose prefix ends in ``text``, and each last token's length, score and number of tokens."""
        last = [(length, self.pieces[text[-length:]], 1) for length in range(1, len(text) + 1) if text[-length:] in self.pieces]
        if text[-1] not in self.pieces:
            size = len(text[-1].encode("utf-8", "replace"))
            last.append((1, self.rare * size, size))
        return next(text[start:] for start in range(len(text) + 1) if text[start:] in self.beginnings), last


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` of every row's whole ``text``; null and blank texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(pieces)
        known: dict[bytes, int] = {}
        for batch in batches:
            if len(known) > MAX_WORDS:
                known.clear()
            texts = batch.column("text").cast(pa.binary())
            new: set[bytes] = set()
            for text in texts:
                new.update((text.as_py() or b"").split())
            for word in sorted(new.difference(known)):
                known[word] = trie.count(WORD_START + word.decode("utf-8", "replace"))
            words_of, tokens_of = [], []
            for text in texts:
                words = (text.as_py() or b"").split()
                words_of.append(len(words))
                tokens_of.append(sum(map(known.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words_of, pa.int64()), pa.array(tokens_of, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document. ``TOKENIZER_DIR`` names the vocabulary's folder if not given."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return count_tokens(read_table(spark, tables_dir, "documents"), pieces)
