"""Token ids as flat binary files, in document order, that a training job can memory-map.

A written folder holds, for each range of documents, ``NAME.tokens`` (ids as little-endian unsigned
16-bit integers, or 32-bit where the vocabulary needs them) and ``NAME.documents`` (64-bit document
ids, then the 64-bit offset at which each document starts in its file, then the file's length).
``files/`` is a Parquet table with one row per range and ``base``: how many ids stand in all ranges
before it.  Bases are prefix sums over the ranges' lengths, so no task needs another's tokens.

A task writes under a name of its own and the table names only the files of the attempts that
counted, so a repeated task cannot damage the result.  Paths may be local (memory-mapped on
reading) or in any store that ``pyarrow.fs`` opens.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from breadcast.llm.pieces import encoder_for, read_definition


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encodes every whole text, appends ``end_id`` and writes the ids in ascending ``doc_id`` order.

    A null text counts as empty and holds the end id alone.  Repeated ids stay, side by side.
    """
    definition_text = read_definition(tokenizer_file)
    definition = docs.sparkSession.sparkContext.broadcast(definition_text)

    def write(batches):
        from tokenizers import Tokenizer

        encoder = encoder_for(definition.value)
        kind = "<u2" if Tokenizer.from_str(definition.value).get_vocab_size() <= 1 << 16 else "<u4"
        store, root = _open_store(folder)
        name, tokens, ids, starts, length = uuid.uuid4().hex, None, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4")
                tokens = tokens or store.open_output_stream(f"{root}/{name}.tokens", buffer_size=1 << 20)
                tokens.write(np.append(found, end_id).astype(kind).tobytes())
                ids.append(doc_id)
                starts.append(length)
                length += len(found) + 1
        if tokens:
            tokens.close()
            with store.open_output_stream(f"{root}/{name}.documents") as index:
                index.write(np.array(ids, "<i8").tobytes() + np.array([*starts, length], "<u8").tobytes())
            yield pa.RecordBatch.from_pylist(
                [{"name": name, "kind": kind, "first_doc": ids[0], "n_documents": len(ids), "n_tokens": length}]
            )

    store, root = _open_store(folder)
    store.create_dir(root)
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "name string, kind string, first_doc long, n_documents long, n_tokens long")
    written.write.parquet(f"{folder}/ranges")
    ranges = docs.sparkSession.read.parquet(f"{folder}/ranges")
    earlier = Window.orderBy("first_doc", "name").rowsBetween(Window.unboundedPreceding, -1)
    ranges.withColumn("base", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/files")


def open_range(folder: str, name: str, kind: str, n_documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, offsets (one more than documents) and tokens of one range; local files are mapped."""
    store, root = _open_store(folder)

    def array_of(path: str, dtype: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, "r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    index = array_of(f"{root}/{name}.documents", "<i8")
    return index[:n_documents], index[n_documents:], array_of(f"{root}/{name}.tokens", kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a written folder: ``doc_id, start, n_tokens, ids_crc32``."""
    files = spark.read.parquet(f"{folder}/files")
    columns = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, tokens = open_range(folder, row["name"], row["kind"], row["n_documents"])
            sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(x, "int64")) for x in (ids, offsets[:-1] + row["base"], np.diff(offsets), sums)], columns
            )

    spread = files.repartition(spark.sparkContext.defaultParallelism * 2)
    return spread.mapInArrow(read, ", ".join(f"{c} long" for c in columns))
