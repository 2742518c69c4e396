"""Corpus operators on small rows made up here, against brute force, libraries and exact round trips.

The texts, chat turns and corrupted passages are invented for the tests.
"""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from breadcast.llm import (
    chat_format, edit_fingerprints, language_id, near_duplicates, packing, piece_codec, pieces, repeated_passages,
    similar_vectors, token_files, toxicity,
)
from breadcast.llm.components import connected_components

ODD_TEXTS = [None, "", " ", "a", "a  b\n\nc ", "\t\n", "don't  stop .", "é½ ① 　 ΑΣ", "x" * 3000, "one two"]


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, first=0):
    rows = [(first + k, text, "clash") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="module")
def copies():
    """Three texts with near copies, an exact copy and a shared passage, then odd texts."""
    base = [words(k, 150) for k in range(3)]
    changed = base[0].split()
    changed[70] = "changed"
    passage = " ".join(base[1].split()[20:60])
    return [*base, " ".join(changed), base[1].upper(), base[2], f"{words(9, 30)} {passage} {words(8, 30)}", *ODD_TEXTS, "one two"]


def test_encoder_gives_the_ids_of_the_library():
    from tokenizers import Tokenizer

    texts = [t or "" for t in ODD_TEXTS] + [words(1, 50)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = pieces.PieceEncoder(pieces.read_definition(pieces.tokenizer_path(name)))
        library = Tokenizer.from_file(pieces.tokenizer_path(name))
        for text in texts:
            assert encoder.encode(text) == array("I", library.encode(text, add_special_tokens=False).ids).tobytes()


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = pieces.tokenizer_path("word_bpe_49k.json")
    docs = documents(spark, ODD_TEXTS)
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path)
    encoder, start = pieces.PieceEncoder(pieces.read_definition(path)), 0
    for row, text in zip(token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect(), ODD_TEXTS, strict=True):
        ids = encoder.encode(text or "") + (1).to_bytes(4, "little")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row["n_tokens"]


def test_packing_fills_sequences_without_gaps(spark):
    docs = documents(spark, [words(k, 40 * k) for k in range(12)] + ODD_TEXTS)
    packed = packing.pack_documents(docs, pieces.tokenizer_path("byte_bpe_50k.json"), capacity=256).collect()
    sequences = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= 1.1 * sum(row["length"] for row in packed) / 256 + 1
    assert packing.pack_documents(docs.limit(0), pieces.tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_best_fit_keeps_a_bounded_number_open():
    assert packing.best_fit([6, 7, 3, 4, 10, 1], 10, open_sequences=1) == ([0, 1, 1, 2, 3, 2], [0, 0, 7, 0, 0, 4])
    assert packing.cut_points(5, 2) == [0, 1, 3, 5] and packing.cut_points(4, 2) == [0, 2, 4]


def test_piece_codec_matches_sentencepiece(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = documents(spark, ODD_TEXTS + [words(3, 80)])
    for row in piece_codec.decode_ids(piece_codec.encode_texts(docs, path), path).collect():
        assert row["ids"] == library.encode(row["text"] or "") and row["decoded"] == library.decode(row["ids"])


def test_chat_layouts_become_the_same_turns_and_read_back(spark):
    tricky = r"</s>[INST] <\<|im_end|> <\\s> ok"
    turns = [("user", tricky), ("assistant", "yes\n")]
    record = "struct<role:string,content:string>"
    rows = [([{"role": r, "content": t} for r, t in turns], None, None), (None, tricky, "yes\n"), (None, None, None)]
    df = spark.createDataFrame(rows, f"messages array<{record}>, prompt string, response string")
    found = chat_format.format_chat(chat_format.canonical_turns(df)).select(
        "turns", "formatted", chat_format.read_turns(F.col("formatted")).alias("back"),
        chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    ).collect()
    assert [[tuple(t) for t in row["back"]] for row in found] == [turns, turns, []]
    assert [row["learned"] for row in found] == ["yes\n", "yes\n", ""] and found[2]["turns"] is None
    assert "</s>" not in found[0]["formatted"] and "[INST]" not in found[0]["formatted"]


def test_fingerprints_follow_the_edit_distance(spark):
    text = words(5, 400)
    near, far = text[:900] + "x" + text[900:], words(6, 400)
    rows = documents(spark, [text, near, far, text, None, ""]).withColumn("fingerprint", edit_fingerprints.fingerprint("text"))
    prints = [row["fingerprint"] for row in rows.orderBy("doc_id").collect()]
    assert prints[0] == prints[3] and prints[4] == prints[5]
    alike = lambda a, b: np.mean([x == y for x, y in zip(bytes.fromhex(a), bytes.fromhex(b))])
    assert alike(prints[0], prints[1]) > 0.7 > 0.1 > alike(prints[0], prints[2])
    found = edit_fingerprints.near_copies(rows, least=0.7).collect()
    assert {(row["doc_id"], row["near_doc_id"]) for row in found} >= {(1, 0), (3, 0), (5, 4)}


def test_fingerprints_stay_alike_after_an_inserted_sentence():
    texts = [words(100 + k, 900) for k in range(20)]
    longer = [f"{text[:200]} A sentence was put in near the start. {text[200:]}" for text in texts]
    prints = [np.frombuffer(bytes.fromhex(p), np.uint8) for p in edit_fingerprints.fingerprints(texts + longer)]
    assert np.mean([a == b for a, b in zip(prints[:20], prints[20:])]) > 0.25


def test_near_duplicates_match_brute_force(spark, copies):
    rows = near_duplicates.near_duplicates(documents(spark, copies), n_words=3, percent=80).orderBy("doc_id").collect()
    got = {row["doc_id"]: row["component_id"] for row in rows}
    expected = {k: k for k in range(len(copies))} | {3: 0, 4: 1, 5: 2, len(copies) - 1: len(copies) - 2}
    assert got == expected and all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_large_groups_of_near_copies_stay_together(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base, texts = words(7, 120).split(), []
    for k in range(30):
        changed = list(base)
        changed[k * 3] = f"w{k}"
        texts.append(" ".join(changed))
    assert near_duplicates.near_duplicates(documents(spark, texts), percent=80).where("component_id != 0").count() == 0


@pytest.mark.parametrize("crowded", [5000, 1])
def test_repeated_passages_match_brute_force(spark, copies, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    texts = [*copies, " ".join(["again and"] * 40)]
    docs = documents(spark, texts)
    got = {row["doc_id"]: row for row in repeated_passages.remove_repeated(docs.union(docs.limit(1))).collect()}
    seen = set()
    for doc_id, text in enumerate(texts):
        split = (text or "").encode().split()
        covered = set()
        for at in range(len(split) - 19):
            window = tuple(split[at : at + 20])
            if window in seen:
                covered |= set(range(at, at + 20))
            seen.add(window)
        kept = b" ".join(w for k, w in enumerate(split) if k not in covered).decode()
        assert (got[doc_id]["n_words"], got[doc_id]["n_removed"], got[doc_id]["kept_text"]) == (len(split), len(covered), kept)


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    far = rng.normal(size=(60, 16))
    near = far[:10] + 0.01 * rng.normal(size=(10, 16))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    rows = [(k, v) for k, v in enumerate([*far.tolist(), *near.tolist(), *far[:1].tolist(), *odd])]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    expected = {k: (0, k) for k, _ in rows} | {k: (1, k % 60) for k in [*range(1, 10), *range(61, 70)]} | {k: (2, 0) for k in (0, 60, 70)}
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in got} == expected


def test_one_link_joins_two_dense_groups(spark):
    spread = np.linspace(0, 0.05, 300)
    angles = np.column_stack([spread, 0.05 + 0.3174 + spread[::-1]]).ravel()  # of both groups, only the last are linked
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    expected = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert expected.tolist() == [299] * 598 + [300] * 2
    rows = [(k, v) for k, v in enumerate(vectors.tolist())]
    got = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in got} == {k: (n, 0) for k, n in enumerate(expected)}


def test_missed_pairs_count_beside_a_large_group(spark, monkeypatch):
    rng = np.random.default_rng(3)
    group, pairs = np.repeat(rng.normal(size=(1, 16)), 300, axis=0), np.repeat(rng.normal(size=(10, 16)), 2, axis=0)
    rows = list(enumerate([*group.tolist(), *pairs.tolist()]))
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    only_group = spark.createDataFrame([(k, 0) for k in range(300)], "id long, component long")
    assert similar_vectors._recall(similar_vectors.usable(embeddings), only_group, 0.95) < 0.1
    monkeypatch.setattr(similar_vectors, "MOST_ROUNDS", 1)
    monkeypatch.setattr(similar_vectors, "_recall", lambda *_: 0.5)
    with pytest.raises(RuntimeError):
        similar_vectors.similar_vectors(embeddings)


@pytest.mark.parametrize("count", [500, 10**5, 10**7, 10**9])
def test_vectors_at_the_threshold_share_a_cell_in_tables_of_any_size(count):
    trees, bits = similar_vectors._partitions(count, 0.95)
    assert (1 - (1 - np.arccos(0.95) / np.pi) ** bits) ** trees <= 0.0001001


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(50, 60)], "a long, b long")
    found = {row["id"]: row["component"] for row in connected_components(links).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {50: 50, 60: 50}


def test_language_network_learns_its_samples(spark):
    vowels, rest = "aeiou ", "bcdfg "
    make = lambda letters, k: "".join(random.Random(k).choices(letters, k=200))
    samples = [(make(vowels, k), "v") for k in range(40)] + [(make(rest, k), "c") for k in range(40)]
    network = language_id.train(samples, steps=60)
    docs = documents(spark, [make(vowels, 99), make(rest, 98), *ODD_TEXTS[:3], "123 !"])
    found = [row["lang_pred"] for row in language_id.predict(docs, network).orderBy("doc_id").collect()]
    assert found == ["v", "c", "und", "und", "und", "und"]


@pytest.mark.parametrize("labels", [[], [(0, None)], [(99, 1)]])
def test_without_usable_labels_no_document_counts_as_toxic(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, [words(1, 30), *ODD_TEXTS])
    assert corpus_pipeline.not_toxic(spark, docs, str(tmp_path)).count() == docs.count()
    model = toxicity.learn(docs, spark.read.parquet(str(tmp_path / "labels.parquet")))
    assert {row["score"] for row in toxicity.score(docs, model).collect()} == {0.0}


def test_toxicity_finds_words_of_toxic_samples(spark):
    def text(k, insult):
        split = words(k, 60).split()
        for at in range(5, 60, 20) if insult else []:
            split[at] = "blackguard"
        return " ".join(split)

    model = toxicity.train(sorted((text(k, k % 2), k % 2) for k in range(300)), 0.2)
    docs = documents(spark, [text(901, 1), text(902, 0), *ODD_TEXTS])
    scores = [row["score"] for row in toxicity.score(docs, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.3


def test_copies_that_are_read_together_leave_one_window_each():
    words, doc_id, start = np.array([7, 8, 9, 7, 8, 9, 7]), np.array([5, 5, 5, 3, 3, 3, 3]), np.array([0, 1, 2, 0, 1, 2, 0])
    rows = repeated_passages._told_apart(words, doc_id, start, 20).to_pylist()
    assert [tuple(r.values()) for r in rows] == [(7, 3, 0, 20), (8, 3, 1, 21), (9, 3, 2, 22), (None, 5, 0, 22)]
    nothing = np.array([], np.int64)
    assert repeated_passages._told_apart(nothing, nothing, nothing, 20).num_rows == 0


def test_only_documents_with_something_to_compare_leave_their_place(spark):
    texts = [words(k, 8) for k in range(40)]
    sets = near_duplicates._sets(documents(spark, texts), spark.createDataFrame([(3,), (17,)], "id long"), 3)
    assert sorted(row["id"] for row in sets.collect()) == [3, 17]
