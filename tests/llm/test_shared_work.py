"""Token counts, the trie of conversations and the filter audit against brute force on rows made up here."""

import hashlib
import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from breadcast.llm import filter_audit, pieces, prefix_trie, token_counts

PARTS = ["<|endoftext|>", "'re", "'", " ", "  ", "\n", "foo", "Bar", "!!", "12", "é", "漢字", "😀", "\t", "<|endof", "x" * 70, "\x85", "ſ"]


@pytest.fixture(scope="module")
def definition():
    return pieces.read_definition(pieces.tokenizer_path("byte_bpe_50k.json"))


def joined(seed, most):
    rng = random.Random(seed)
    return "".join(rng.choices(PARTS, k=rng.randint(0, most)))


def test_spliced_counts_equal_those_of_whole_texts(definition):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(definition)
    counter = token_counts.TokenCounter(definition, chunk=60, overlap=12)
    for text in [joined(seed, 120) for seed in range(1000)] + [" " * 500, "x" * 5000, "é" * 300]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False))


def test_merge_rules_give_the_ids_of_the_library():
    from array import array

    from tokenizers import Tokenizer

    texts = [f"{c} a{c}b 1{c}2  {c}{c} 'S{c}" for c in map(chr, [*range(0, 0x300), *range(0x2000, 0x2040), 0x20AC])]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        text = pieces.read_definition(pieces.tokenizer_path(name))
        encoder, library = pieces.PieceEncoder(text), Tokenizer.from_str(text)
        for text in texts + [joined(seed, 60) for seed in range(500)]:
            assert encoder.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_a_full_memory_keeps_pieces_in_use(definition, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_PIECES", 10)
    encoder = pieces.PieceEncoder(definition)
    rare = " ".join(f"often 漢{k}" for k in range(100))
    assert encoder.encode_pieces(rare) == pieces.PieceEncoder(definition).encode(rare)
    assert len(encoder.rest) <= 10 and len(encoder.rest.older) <= 10
    assert "often" in encoder.rest or "often" in encoder.rest.older


def test_counts_of_odd_rows(spark):
    path = pieces.tokenizer_path("byte_bpe_50k.json")
    rows = [(1, None, 5), (2, "", 5), (3, "é", 5), (3, "é", 5), (4, "word " * 60_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(map(tuple, token_counts.count_tokens(docs, path).collect()))
    assert found == [(1, 0, 0), (2, 0, 0), (3, 2, 1), (3, 2, 1), (4, 300_000, 60_001)]
    assert token_counts.count_tokens(docs.limit(0), path).collect() == []


def trie_by_brute_force(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        rows.append(
            (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
             hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(rows, key=repr)


@pytest.mark.parametrize("shard_turns", [10, 100_000])
def test_trie_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "BAND", 3)
    monkeypatch.setattr(prefix_trie, "IDS_A_ROW", 2)
    rng = random.Random(5)
    made = {k: tuple((rng.choice("ua"), rng.choice(["", "x", "yé"])) for _ in range(rng.randint(0, 5))) for k in range(60)}
    made |= {k: (("u", "same"), ("a", "copy")) for k in range(100, 130)} | {200: (("u", "long"),) * 40, 201: (("", "u"),), 202: (("u", ""),)}
    rows = [(k, [(r or None, t or None) for r, t in turns] or None, 1) for k, turns in made.items()]
    df = spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, depth int")
    found = prefix_trie.prefix_trie(df)
    assert sorted(map(tuple, found.collect()), key=repr) == trie_by_brute_force(made)
    assert prefix_trie.prefix_trie(df.limit(0)).collect() == []


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["a", "b", "cd", "E", "f#", "gh", "IJ", *map(str, range(90))], k=rng.choice([3, 49, 50, 90]))) for _ in range(60)]
    texts += texts[:15] + [None, "", "  ", "AB " * 30_000]
    docs = [(k, text, rng.choice(["s", "t", None, ""]), 0) for k, text in enumerate(texts)]
    rng.shuffle(docs)
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 90, 2)]
    marked = {k: (quality == 1, toxic == 1) for k, quality, toxic in labels}

    def fails(doc):
        text = doc[1] or ""
        found = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text) if w]
        earlier = any((t or "") == text for k, t, _, _ in docs if k < doc[0])
        capitals = sum("A" <= c <= "Z" for c in text)
        tests = [len(found) < 50, 100 * len(set(found)) < 65 * len(found), 100 * capitals > 5 * len(text), any(c in text for c in "#$%&*|"), earlier]
        return {name for name, failed in zip("ABCDE", tests) if failed}

    want, shares = {}, {}
    failed = {doc[0]: fails(doc) for doc in docs}
    for part in {doc[2] or "" for doc in docs}:
        rows = [doc[0] for doc in docs if (doc[2] or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                hits = sum(name in failed[k] for k in rows)
                want[part, "".join(order), step] = (
                    len(left), len(removed), hits - len(removed), sum(failed[k] == {name} for k in rows),
                    sum(marked.get(k, (0, 0))[0] for k in removed), sum(marked.get(k, (0, 0))[1] for k in removed),
                )
                shares[part, name] = shares.get((part, name), 0) + len(removed)
    schema = "doc_id long, text string, source string, failed int"
    df, marks = spark.createDataFrame(docs, schema), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r[0], r[1], r[2]): tuple(r[3:]) for r in filter_audit.audit_filters(df, marks).collect()}
    assert found == {key: (*counts, shares[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}
    assert filter_audit.audit_filters(df.limit(0), marks).collect() == []
