"""Encoding, token counts, languages and pseudonyms on small rows made up for the tests."""

from __future__ import annotations

import os
import re

import pytest
import tiktoken

from ledgerspark.llm import byte_pairs, language, pseudonyms, token_counts

# Made-up texts, some of them odd.
TEXTS = ["", None, " ", "It's 12 o'clock,  don't wait\n\n\tnow ", "日本語 ünï 🙂 <|endoftext|>", "a" * 3_001, "=" * 501 + "abab" * 300,
         "x\u0085y　z \x1c", "the cat " * 5_000]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


def test_encoding_equals_the_tokenizer_library_and_decodes_to_the_text(spark, ranks):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={token: rank for rank, token in enumerate(ranks)})
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)] + [(None, "no id", None)], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    for number, text in [*enumerate(TEXTS), (None, "no id")]:
        assert found[number]["ids"] == library.encode_ordinary(text or ""), number
        assert found[number]["bytes"].decode() == (text or "")


def test_encoding_an_empty_table(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def best_segmentation(word, pieces):
    """Best score and fewest tokens by trying every cut."""
    best = [(0.0, 0)]
    rare = min(pieces.values()) - 10
    for end in range(1, len(word) + 1):
        size = len(word[end - 1].encode())
        options = [(best[end - 1][0] + rare * size, best[end - 1][1] - size)]
        options += [(best[s][0] + pieces[word[s:end]], best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
        best.append(max(options))
    return -best[-1][1]


def test_shared_prefixes_count_as_separate_words_do(spark):
    pieces = {"▁": -3.0, "▁a": -2.0, "ab": -1.5, "b": -2.5, "abc": -4.0, "c": -2.0, "▁ab": -3.2}
    words = ["ab", "abc", "abcab", "b", "cab", "añb", "abcabcabc"]
    trie = token_counts.Trie(pieces)
    assert [trie.count("▁" + w) for w in words] == [best_segmentation("▁" + w, pieces) for w in words]
    docs = spark.createDataFrame([(1, " ab  abc\n"), (2, None), (3, "")], "doc_id long, text string")
    rows = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in token_counts.count_tokens(docs, pieces).collect()}
    assert rows == {1: (2, trie.count("▁ab") + trie.count("▁abc")), 2: (0, 0), 3: (0, 0)}


def test_languages_of_texts_that_were_not_learned(spark):
    rows = [("en", "the cat and the dog went with the child to the house"), ("de", "der hund und die katze gingen mit dem kind nach hause"),
            (None, "no label"), ("en", None), ("de", "")]
    profiles = language.learn_profiles(spark.createDataFrame(rows * 3, "lang string, text string"))
    assert profiles.languages == ["de", "en"]
    docs = spark.createDataFrame([("the child with the dog", 1), ("das kind und der hund", 2), ("1234 !!", 3), (None, 4), ("", 5)], "text string, score int")
    found = [(r["lang_pred"], 0 <= r["score"] <= 1) for r in language.identify(docs, profiles).collect()]
    assert found == [("en", True), ("de", True), ("und", True), ("und", True), ("und", True)]


def test_nothing_learned_means_undetermined(spark):
    profiles = language.learn_profiles(spark.createDataFrame([], "lang string, text string"))
    assert language.identify(spark.createDataFrame([("some text",)], "text string"), profiles).first()["lang_pred"] == "und"


def test_held_out_accuracy(spark, sf001):
    rows = (language.document_languages(spark, sf001).filter("held_out")
            .join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect())
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def mask(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r["text"] for r in pseudonyms.pseudonymize(docs, "test key").collect()]


# Personal data made up for the test.
PRIVATE = ["jane.doe7@mail7.example.com", "4111 1111 1111 1111", "4111-1111-1111-1111", "192.168.0.12", "+1 (017) 555-7713", "123-45-6789",
           "1984-02-29", "29.02.1984", "02/29/1984", 'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"']
HARMLESS = ["4111 1111 1111 1112", "31.04.2020", "1.2.3.4.5", "000-12-3456", "a@b", "", None, "version 3.0, page 12", "word " * 30_000, "a" * 50_000,
            "1 23 " * 50_000, "4" * 40]


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    masked = mask(spark, [f"see {p}, or {p}!" for p in PRIVATE])
    for private, text in zip(PRIVATE, masked):
        first, second = re.fullmatch(r"see (.*), or (.*)!", text).groups()
        assert first == second != private
        assert re.sub("[0-9]+" if "." in private else "[0-9]", "9", re.sub("[a-z]", "9", first)) \
            == re.sub("[0-9]+" if "." in private else "[0-9]", "9", re.sub("[a-z]", "9", private)) or "token" in private
    digits = [re.sub(r"\D", "", masked[i].split(",")[0]) for i in (1, 2)]
    assert digits[0] == digits[1]
    assert sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits[0]))) % 10 == 0


# Card numbers made up for the test, in every usual grouping.
CARDS = ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3782 822463 10005", "3056 930902 5904", "4222222222222"]


def test_card_numbers_beside_other_numbers_are_replaced(spark):
    around = ["{} 12/27", "{} 12 27 123", "{} 123", "12 {}", "2023 {} 2027", "no. 7-{}-1", "{} 12345678901234567890"]
    pairs = [(a, b) for a in CARDS for b in CARDS]
    masked = mask(spark, CARDS + [f"{a} {b}" for a, b in pairs] + [text.format(card) for text in around for card in CARDS])
    alone = dict(zip(CARDS, masked))
    assert all(alone[card] != card for card in CARDS)
    assert masked[len(CARDS):] == [f"{alone[a]} {alone[b]}" for a, b in pairs] + [text.format(alone[card]) for text in around for card in CARDS]


def test_other_values_beside_numbers_are_replaced(spark):
    # Made up for the test; the last is a card number in an unusual grouping.
    values = ["192.168.0.12", "017-555-7713", "123-45-6789", "1984-02-29", "7jane@example.com", "41 1111 11111111 11"]
    masked = mask(spark, values + [f"1234567 {v} 4111 1111 1111 1111" for v in values[:-1]] + CARDS[1:2])
    assert all(v != m for v, m in zip(values, masked))
    assert masked[len(values):-1] == [f"1234567 {m} {masked[-1]}" for m in masked[:len(values) - 1]]


def test_invalid_numbers_and_plain_texts_stay(spark):
    assert mask(spark, HARMLESS) == HARMLESS


def test_different_values_get_different_pseudonyms(spark):
    days = [f"2001-{m:02d}-{d:02d}" for m in range(1, 13) for d in range(1, 29)]
    assert len(set(mask(spark, days))) == len(days)
