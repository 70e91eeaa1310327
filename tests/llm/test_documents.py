"""Fingerprint groups, test passages, packing and rules against plain versions
on small texts made up for the tests."""

import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash

from larder.llm import decontaminate, host_rules, packing, simhash

BLANK = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "One", "one two", "Été déjà-vu  x\x0by", "der " * 300, "ab|cd #x $$ <b>\n\nab|cd #x $$ <b>\n"]


def _text(rnd, n, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}é"[:rnd.randrange(3, 7)] + rnd.choice(["", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(7)
    base = [_text(rnd, rnd.randrange(1, 400)) for _ in range(60)]
    copies = [b.replace(b.split()[0], "Changed", 1) for b in base[:20]] + base[:10]
    return ODD + base + copies


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "row", "text" of another case and result names are columns that a caller may well have
    rows = [(i, t, "h1" if i % 3 else None, "x", 5) for i, t in enumerate(texts)] + [(3, "One", "h1", "x", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row string, fingerprint int").repartition(4)


def _plain_fingerprint(text):
    words = re.findall(BLANK, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    spans = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in spans]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(docs, texts):
    prints = [_plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    got = simhash.near_duplicate_groups(docs).select("row.doc_id", "fingerprint", "component_id").collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id])


def test_every_group_keeps_one_document_though_ids_repeat(spark):
    first, second, third = (" ".join(f"{k}{i}" for i in range(80)) for k in "abc")
    rows = [(1, first), (2, first), (1, second), (1, second), (3, second), (None, third), (None, None), (4, " ")]
    docs = spark.createDataFrame([(*r, i % 2) for i, r in enumerate(rows)], "doc_id long, text string, kept_id int")
    got = simhash.one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(got.select("doc_id", "text").collect(), key=str) == sorted([(1, first), (1, second), (None, third), (4, " ")], key=str)


def test_crowded_keys_lose_no_link(spark):
    rnd = random.Random(1)
    values = {0}
    while len(values) < 300:  # a dense cluster, dealt in chunks far smaller than itself
        values.add(rnd.choice(sorted(values)) ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    pairs = simhash.linked_pairs(spark.createDataFrame(signed, "fingerprint long"), chunk=16).collect()
    root = {v[0]: v[0] for v in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        assert ((a ^ b) % 2**64).bit_count() <= 3
        root[find(a)] = find(b)
    assert len({find(v) for v in root}) == 1


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_test_passages_match_brute_force(spark, texts, docs, block_bytes):
    long = [t for t in texts if t and len(t.split()) > 60]
    items = [(i, " ".join(t.split()[20:20 + n]).upper()) for i, (t, n) in enumerate(zip(long, [10, 12, 30, 9, 40] * 5))]
    items += [(900, "one"), (901, ""), (902, None), (903, "der DER, der"), (None, "x")]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_test_passages(docs, frame, block_bytes=block_bytes).withColumn(
        "n_hit", decontaminate.covered_words("matches")).select("row.doc_id", "n_words", "n_hit", "matches.item", "near").collect()
    assert len(found) == len(texts) + 1
    for r in found:
        words, hit, ids = _words(texts[r.doc_id]), set(), set()
        for item, text in items:
            query = _words(text)
            for a in range(max(1, len(query) - 9) if query and item is not None else 0):
                window = query[a:a + 10]
                for b in range(len(words) - len(window) + 1):
                    if words[b:b + len(window)] == window:
                        hit.update(range(b, b + len(window)))
                        ids.add(str(item))
        assert (r.n_words, r.n_hit, set(r.item)) == (len(words), len(hit), ids)
        assert ids <= set(r.near)


def test_proximity_finds_shuffled_words(spark):
    # made-up words: all of the item's stand close together in 1, too far apart in 2
    docs = spark.createDataFrame([(1, "a c x b d"), (2, "a " + "x " * 50 + "b c d")], "doc_id int, text string")
    items = spark.createDataFrame([(7, "a b c d")], "item_id int, text string")
    got = {r.doc_id: r.near for r in decontaminate.find_test_passages(docs, items).select("row.doc_id", "near").collect()}
    assert got == {1: ["7"], 2: []}


def test_added_tokens_have_one_id_in_either_file():
    folder = os.environ["TOKENIZER_DIR"]
    ranks, described = (packing.load_encoder(f"{folder}/byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    # made-up texts that hold the marker of a text's end
    for text in ("one<|endoftext|>two", " <|endoftext|> \n<|endoftext|><|endoftext|>", "<|endoftext|", "<|endoftext |>"):
        assert [*ranks(text)] == [*described(text)]
    assert [*ranks("<|endoftext|>")] == [50256]


def test_pieces_and_sequences_are_whole(docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    encode = packing.load_encoder(f"{folder}/byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=64).select(
        "row.doc_id", "piece", "start", "length", "ids_crc32", "ids")
    rows = packing.pack(pieces, capacity=64, small=8).collect()
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        mine = sorted(by_doc[i], key=lambda r: r.piece)[::2 if i == 3 else 1]
        data = b"".join(r.ids for r in mine)
        assert list(struct.unpack(f"<{len(data) // 4}I", data)) == [*encode(text or ""), 2]
        assert all(r.length == 64 for r in mine[1:])
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64


def test_very_long_texts_are_cut(spark):
    # texts made up for the test: 20 MB of words, and two million blanks
    docs = spark.createDataFrame([(1, "some words of a long text " * 800_000), (2, "a" + " " * 2_000_000 + "b")], "doc_id long, text string")
    rows = packing.pack_documents(docs.repartition(2, "doc_id"), os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken").collect()
    tokens = {i: sum(r.length for r in rows if r.doc_id == i) for i in (1, 2)}
    assert tokens == {1: 6 * 800_000 + 2, 2: 2_000_002}
    assert max(Counter(r.sequence_id for r in rows).values()) < 1024 and max(r.offset + r.length for r in rows) <= 1024


@pytest.mark.parametrize("groups", [2000, 40])
def test_plan_is_near_the_lower_bound(groups):
    rnd = random.Random(5)
    counts = Counter(rnd.randrange(1, 1025) for _ in range(20_000)) + Counter(int(rnd.expovariate(0.01)) % 1024 + 1 for _ in range(40_000))
    rounded = packing.size_groups(counts, 64, groups)
    sizes = Counter()
    for n, times in counts.items():
        assert rounded[n] >= n
        sizes[rounded[n]] += times
    plan = packing.packing_plan(sizes, 1024, 64)
    fill, placed = Counter(), Counter()
    for size, first, times, sequence in plan:
        placed[size] += times
        for k in range(sequence, sequence + times):
            fill[k] += size
    assert placed == sizes and max(fill.values()) <= 1024
    assert len(fill) <= 1.002 * sum(n * c for n, c in sizes.items()) / 1024


def test_rule_measures_match_plain_counts(docs, texts):
    got = host_rules.judge_documents(docs).select("row.doc_id", "*").collect()
    assert len(got) == len(texts) + 1
    for r in got:
        text = texts[r.doc_id] or ""
        words = re.findall(BLANK, text)
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(BLANK, x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.kept and r.base_failed)


def test_host_rates_shrink_and_bad_hosts_fail(spark):
    rows = [("good", i < 20) for i in range(1000)] + [("bad", i < 900) for i in range(1000)] + [("tiny", True)]
    got = {r.host: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert got["bad"].host_failed and not got["good"].host_failed
    assert got["tiny"].failure_rate < 1


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicate_groups(none).isEmpty()
    assert decontaminate.find_test_passages(none, items).isEmpty()
    assert decontaminate.find_test_passages(docs, items).filter("size(matches) > 0").isEmpty()
    assert host_rules.judge_documents(none).isEmpty()
    assert packing.pack_documents(none, os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken").isEmpty()
