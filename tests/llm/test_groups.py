"""Near copies, leaked test items, shards and packing against brute-force versions.  All texts are made up for the tests."""

import os
import random
import zlib
from collections import defaultdict

import pytest

from sparktally.llm.components import connected_components
from sparktally.llm.decontaminate import leaked_items, without_leaks
from sparktally.llm.near_duplicates import near_duplicates
from sparktally.llm.packing import pack
from sparktally.llm.shards import shards_by_bytes

SCHEMA = "doc_id bigint, text string, source string, set_id string"  # set_id: a column that also exists inside the operator


def words(seed, n):
    pick = random.Random(seed)
    return [f"w{pick.randrange(5000)}" for _ in range(n)]


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


@pytest.fixture(scope="module")
def texts():
    """Ten families of edited copies, exact copies, and odd rows."""
    out = []
    for family in range(10):
        base = words(family, 120)
        for copy in range(8):
            edited = list(base)
            for k in range(copy):
                edited[(17 * k + copy) % 120] = f"x{copy}"
            out.append(" ".join(edited))
    out += [out[0], out[0].upper(), None, "", " \t\n", "one two", "ONE  two", "one two three", " ".join(words(99, 30_000))]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_near_duplicates_equal_brute_force(docs, texts, threshold):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= round(100 * threshold) * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, threshold).collect()}
    assert got == {i: (len(s), top(i), top(i) == i) for i, s in enumerate(sets)}


def test_near_duplicates_in_tables_cut_into_blocks(docs, texts, monkeypatch):
    monkeypatch.setattr("sparktally.llm.near_duplicates.BLOCK", 2)
    test_near_duplicates_equal_brute_force(docs, texts, 0.85)


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates(docs.limit(0), 0.8).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_leaks_inside_long_documents(spark, docs):
    item = " ".join(words(500, 30))
    long = words(501, 20_000)
    rows = [(1000, " ".join(long[:9000]) + " " + item.upper() + " " + " ".join(long[9000:]), "s", "x"), (1001, " ".join(long), "s", "x"),
            (1002, " ".join(item.split()[:14]), "s", "x"), (None, item, "s", "x")]
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "one two")], "item_id int, text string")
    found = docs.unionByName(spark.createDataFrame(rows, SCHEMA))
    assert {(r.doc_id, r.item_id, r.containment) for r in leaked_items(found, items).collect()} == {(1000, 1, 1.0), (85, 4, 1.0), (86, 4, 1.0)}
    assert without_leaks(found, items).count() == found.count() - 3
    assert leaked_items(docs, items.limit(0)).count() == 0


def test_every_short_item_inside_a_long_document_is_found(spark):
    pick = random.Random(5)
    words = [[f"w{pick.randrange(10**6)}" for _ in range(3000)] for _ in range(50)]
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id int, text string")
    places = [(i, at) for i in range(50) for at in range(0, 2950, 50)]
    items = spark.createDataFrame([(n, " ".join(words[i][at:at + 5 + n % 3])) for n, (i, at) in enumerate(places)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(documents, items).collect()} == {(i, n) for n, (i, _) in enumerate(places)}


def test_small_groups_beside_a_hot_text_stay_in_one_shard(spark):
    groups = [(3 * g + i, f"text {g} " + "x" * 50) for g in range(400) for i in range(3)]
    hot = [(10_000 + i, "the same text everywhere " * 4) for i in range(3000)]
    frame = spark.createDataFrame(groups + hot, "doc_id int, text string")
    shards = defaultdict(set)
    for r in shards_by_bytes(frame, 4).where("doc_id < 10000").collect():
        shards[r.doc_id // 3].add(r.shard)
    assert len(shards) == 400 and all(len(s) == 1 for s in shards.values())


def test_shards_are_equal_and_gapless(docs, texts):
    rows, by = shards_by_bytes(docs, 5).collect(), defaultdict(list)
    for r in rows:
        by[r.shard].append(r)
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert len(rows) == len(texts)
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by.values())
    largest = max(r.size for r in rows)
    assert all(abs(sum(r.size for r in s) - sum(r.size for r in rows) / 5) <= largest for s in by.values())
    assert shards_by_bytes(docs.limit(0), 5).count() == 0


def test_packing_is_whole_and_unpadded(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack(docs, path, window=256).collect():
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = [*model.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            data = b"".join(t.to_bytes(4, "little") for t in ids[at:at + p.length])
            assert (p.start, p.ids_crc32, p.doc_tokens) == (at, zlib.crc32(data), len(ids))
            at += p.length
        assert at == len(ids)
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at.bit_count() == 1  # a power of two needs no padding
    assert pack(docs.limit(0), path).count() == 0


def test_special_tokens_in_any_case_get_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "<|ENDOFTEXT|>", "x<|EndOfText|>y!", "<|startoftext|>a,b <|StartOfText|>", "<|", "|> <|end of text|>", "A<|endoftext|>,<|ENDOFTEXT|>"]
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, source string")
    for p in pack(rows, path).collect():
        ids = [*model.encode(texts[p.doc_id], add_special_tokens=False).ids, 1]
        assert p.doc_tokens == len(ids)
        assert p.ids_crc32 == zlib.crc32(b"".join(t.to_bytes(4, "little") for t in ids[p.start:p.start + p.length]))
