"""Phrases, archives and tries against plain versions, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard

from ledgerspark.llm import archives, phrases, prefix_trie, quotient_filter


def plain_collocations(docs, least_count: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, seen in counts.items():
        often = {p: a for p, a in seen.items() if a >= least_count and len(p) > 1}
        hidden = {p[i:i + size] for p, a in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= seen[p[i:i + size]]}
        rows = []
        for p, a in often.items():
            score, k = min((1000 * a * totals[lang] // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, rank, text.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(rows)[:best], 1)]
    return sorted(found)


def odd_texts(count: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["a", "B", "b", "ß", "été", "x\x01", "x", " ", "long" * 50, "n1", "n2", "n3", "of", "the"]
    fixed = ["the end of the line", "A b a b a", "x y\tz  x y", "one. two, three; four\nfive\rsix\x0bseven"]
    texts = [(rng.choice(["en", "de", None, ""]), " ".join(rng.choice(words + fixed) + rng.choice(["", "", ",", "\n", "\t"])
                                                            for _ in range(rng.randint(0, 60)))) for _ in range(count)]
    return texts + [("en", None), (None, None), ("xx", ""), ("en", " \n ")] + texts[:5] * 3


@pytest.mark.parametrize(("least", "best", "chunk_words", "split_bytes", "group"), [(3, 2000, 2_000_000, 4_000_000, 2_000_000), (5, 7, 300, 40, 500)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, least, best, chunk_words, split_bytes, group):
    monkeypatch.setattr(phrases, "GROUP_ENTRIES", group)
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "SPLIT_BYTES", split_bytes)
    rows = odd_texts(150)
    docs = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows], "lang string, text string, n long, phrase string")
    found = sorted(tuple(row) for row in phrases.collocations(docs, least, best).collect())
    assert found == plain_collocations(rows, least, best)


def test_phrases_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_text_is_split_alike_in_parts(monkeypatch):
    text = "the end, of  the\tline ".encode() * 50
    whole = phrases.numbered(text, phrases._Numbers())
    monkeypatch.setattr(phrases, "SPLIT_BYTES", 7)
    assert (phrases.numbered(text, phrases._Numbers()) == whole).all()


@pytest.mark.parametrize("length", range(2, 6))
def test_filters_lose_nothing(length):
    rng = np.random.default_rng(length)
    rows = rng.integers(1, 2**9, (3_000, length), dtype=np.uint32) % rng.choice([3, 500], (3_000, 1)).astype(np.uint32)
    columns = list(rows.T)
    halves = [quotient_filter.combine(quotient_filter.exchange([c[part] for c in columns], 9)) for part in (slice(0, 1_000), slice(1_000, None))]
    halves = [quotient_filter.from_bytes(quotient_filter.to_bytes(*half), len(half[1])) for half in halves]
    merged, counts = quotient_filter.combine([np.concatenate(pair) for pair in zip(halves[0][0], halves[1][0])], np.concatenate([halves[0][1], halves[1][1]]))
    found = dict(zip(zip(*(c.tolist() for c in quotient_filter.exchange(merged, 9))), counts.tolist()))
    assert found == Counter(map(tuple, rows.tolist()))


def page_rows():
    rng = random.Random(2)
    pages = [(i, f"http://a.example/{i}", rng.choice(["<p>same</p>", "", None, f"<p>{i}</p>" * 40, "é" * 9])) for i in range(300)]
    return pages + [(300, None, "<p>no url</p>"), (301, "http://a.example/a b\r\nWARC-Type: x", "line\r\n\r\nbreaks"), (302, "", "x" * 3_000_000)]


@pytest.mark.parametrize("archive_bytes", [archives.ARCHIVE_BYTES, 4_000])
def test_pages_survive_the_archive(spark, tmp_path, monkeypatch, archive_bytes):
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", archive_bytes)
    monkeypatch.setattr(archives, "SAMPLE_BYTES", 20_000)
    rows = page_rows()
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, payload string")
    written = archives.write_archives(pages, str(tmp_path))
    assert sum(row["records"] for row in written.collect()) == len(rows)
    found = {row["record_id"]: row for row in archives.read_archives(written).collect()}
    best = {(html or ""): page_id for page_id, _, html in rows}
    for page_id, _, html in rows:
        row, content = found[f"urn:x-page:{page_id}"], (html or "").encode()
        original = best[html or ""]
        assert row["fault"] is None and row["payload_bytes"] == len(content)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(content).digest()).decode()
        if original == page_id:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, content)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"urn:x-page:{original}", None)
    assert found["urn:x-page:301"]["url"] == "http://a.example/a%20b%0D%0AWARC-Type:%20x"


def test_pages_without_ids_and_without_rows(spark, tmp_path):
    rows = [(None, None, "a"), (None, None, "a"), (None, None, "b"), (4, None, "b"), (4, None, "b"), (3, None, "c"), (2, None, "c")]
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path), least_bytes=1)
    found = Counter((r["record_id"], r["record_type"], r["refers_to"]) for r in archives.read_archives(written).collect())
    assert found == {("urn:x-page:", "response", None): 2, ("urn:x-page:", "revisit", "urn:x-page:4"): 1, ("urn:x-page:4", "response", None): 2,
                     ("urn:x-page:3", "response", None): 1, ("urn:x-page:2", "revisit", "urn:x-page:3"): 1}
    none = archives.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert archives.read_archives(none).count() == 0


def record(payload: bytes = b"hello") -> bytes:
    digest = hashlib.sha1(payload).digest()
    return archives.record_head("urn:x-page:1", "http://a.example", "2024-01-01T00:00:00Z", digest, len(payload), None) + payload + b"\r\n\r\n"


def test_faulty_records_are_named():
    assert archives.parse_record(record())["fault"] is None
    assert "length" in archives.parse_record(record()[:-1])["fault"]
    assert "length" in archives.parse_record(record() + b"x")["fault"]
    assert "digest" in archives.parse_record(record().replace(b"hello", b"hallo"))["fault"]
    assert "warc-date" in archives.parse_record(record().replace(b"WARC-Date", b"X-Date"))["fault"]
    assert "version" in archives.parse_record(record().replace(b"WARC/1.1", b"HTTP/1.1"))["fault"]


@pytest.mark.parametrize("packed", [True, False])
def test_dictionaries_may_be_compressed_themselves(packed):
    samples = [f"<p>{i} some words that repeat on every page {i}</p>".encode() for i in range(500)]
    dictionary = archives.learn_dictionary(samples)
    content = zstandard.ZstdCompressor().compress(dictionary.as_bytes()) if packed else dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    archive = archives.DICTIONARY_FRAME + len(content).to_bytes(4, "little") + content + b"".join(map(compressor.compress, samples))
    assert list(archives.read_frames(io.BytesIO(archive))) == samples
    with pytest.raises(ValueError, match="ends within"):
        list(archives.read_frames(io.BytesIO(archive[:-3])))


def plain_trie(conversations: dict[int, tuple]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    ends = defaultdict(list)
    for conv_id in sorted(conversations):
        ends[conversations[conv_id]].append(str(conv_id))
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node], leaves[node], saved[node],
                   hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node, convs in members.items())


@pytest.mark.parametrize("group", [prefix_trie.GROUP, 4])
def test_trie_equals_one_built_turn_by_turn(spark, monkeypatch, group):
    monkeypatch.setattr(prefix_trie, "GROUP", group)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 2)
    rng = random.Random(4)
    conversations = {}
    for conv_id in range(-3, 60):
        shared = conversations.get(rng.randrange(-3, 60), ())[:rng.randint(0, 150)]
        conversations[conv_id] = shared + tuple((rng.choice(["user", ""]), rng.choice(["", "é", "ok"])) for _ in range(rng.choice([0, 0, 1, 5, 17, 70])))
    turns = [(c, place, role or None, text or None, "clash") for c, rows in conversations.items() for place, (role, text) in enumerate(rows, 1)]
    turns += [(c, None, None, None, "clash") for c in conversations]
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, "conv_id long, place long, role string, text string, depth string")).collect()
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == plain_trie(conversations)


def test_turns_are_numbered_in_order(spark):
    rows = [(1, 5, "b", "x"), (1, None, "z", None), (1, 5, "a", "y"), (1, 5, "a", "y"), (2, 0, None, "x"), (1, -1, "c", "")]
    found = prefix_trie.number_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, "z", ""), (1, 2, "c", ""), (1, 3, "a", "y"), (1, 4, "a", "y"), (1, 5, "b", "x"), (2, 1, "", "x")]


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, place long, role string, text string")).collect() == []
