"""SentencePiece encoding and decoding of whole texts with a shared-prefix Viterbi pass.

A text is split into marked words (each with the spaces before it as ``▁``), since no piece goes on
past the end of a word.  The distinct words that a task has not met yet are sorted, which lays them
out as the depth-first walk of their trie, and the forward table of each word is kept up to the
prefix it shares with the next.

The models are byte-pair encodings, whose result is not the split with the highest sum of scores.
The forward state of a prefix is therefore the last piece of that prefix's encoding: a piece may
follow it exactly when the pair, encoded by itself, stays this pair.  This gives the same ids as the
``sentencepiece`` library.
"""

from __future__ import annotations

import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words in each of the two generations of a worker's memory.
REMEMBERED_WORDS = 400_000
#: The same for pairs of pieces.
REMEMBERED_PAIRS = 400_000

_MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        pieces = processor.id_to_piece(list(range(size)))
        scores = processor.get_score(list(range(size)))
        special = {i for i in range(size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.ids = {piece: i for i, piece in enumerate(pieces) if i not in special}
        self.scores = {piece: scores[i] for piece, i in self.ids.items()}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in special if processor.is_byte(i)}
        self.ends = {piece[k:] for piece in self.ids for k in range(len(piece))}
        self.bytes = [b"" if i in special else piece.replace(MARK, " ").encode() for i, piece in enumerate(pieces)]
        for value, i in self.byte_ids.items():
            self.bytes[i] = bytes([value])
        self.piece_bytes = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.older_pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}  # ids as little-endian 32-bit integers
        self.older: dict[str, bytes] = {}  # the generation before; words met again move up from it

    def merged(self, text: str) -> list[str]:
        """``text`` by the merge rule itself: join the best-scored neighbours until none join."""
        parts = list(text)
        while True:
            best, at = None, 0
            for k in range(len(parts) - 1):
                score = self.scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if best is None:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, last: str, piece: str) -> bool:
        """Whether ``piece`` may follow ``last``: the two, encoded together, stay as they are."""
        known = self.older_pairs.get((last, piece))
        if known is None:
            known = self.merged(last + piece) == ([last, piece] if last else [piece])
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.older_pairs = dict(self.pairs)
            self.pairs.clear()
        self.pairs[last, piece] = known
        return known

    def learn(self, words: set[str]) -> None:
        """Encodes new words in sorted order, reusing the forward table over each shared prefix.

        Exactly one piece ends each prefix, so the search for it may go from short to long and stops
        where no piece of the model ends in these characters.
        """
        ids, ends, known_pair, follows, ids_of = self.ids, self.ends, self.pairs.get, self.follows, self.ids_of
        table, before = [""], ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del table[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, piece = end - 1, word[end - 1]
                while True:
                    if piece in ids or start == end - 1:
                        fits = known_pair((table[start], piece))
                        if fits or fits is None and follows(table[start], piece):
                            break
                    start -= 1
                    piece = word[start:end]
                    if start < 0 or piece not in ends:
                        raise ValueError(f"no piece ends {word[:end]!r}")
                table.append(piece)
            end, found = len(word), []
            while end:
                piece = table[end]
                found.append(ids_of(piece))
                end -= len(piece)
            found.reverse()
            self.words[word] = b"".join(found)
            before = word

    def ids_of(self, piece: str) -> bytes:
        """The id of a piece, or those of the bytes of a character that the model lacks."""
        return self.piece_bytes.get(piece) or b"".join(self.byte_ids[b].to_bytes(4, "little") for b in piece.encode())

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.marked_words(text) for text in texts]
        wanted = set().union(*split)
        new = wanted - self.words.keys()
        if new and len(self.words) + len(new) > REMEMBERED_WORDS:
            self.older, self.words, new = self.words, {}, wanted
        known = new & self.older.keys()
        self.words.update((word, self.older[word]) for word in known)
        self.learn(new - known)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    @staticmethod
    def marked_words(text: str) -> list[str]:
        return _MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


def _id_lists(encoded: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(ids) // 4 for ids in encoded], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


_codecs: dict[int, PieceCodec] = {}


def _codec(model: bytes) -> PieceCodec:
    key = hash(model)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = PieceCodec(model)
    return _codecs[key]


def _with_column(df: DataFrame, source: str, target: str, kind: str, model_file: str, convert) -> DataFrame:
    with open(model_file, "rb") as file:
        model = df.sparkSession.sparkContext.broadcast(file.read())
    schema = df.withColumn(target, F.lit(None).cast(kind)).schema

    def run(batches):
        codec = _codec(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = convert(codec, part.column(source).to_pylist())
                columns = {name: part.column(name) for name in part.schema.names} | {target: values}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in schema.names})

    return df.mapInArrow(run, schema)


def encode_texts(df: DataFrame, model_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Adds ``ids_col`` (replacing a column of that name): the piece ids of each whole text.

    A null or empty text has no ids.
    """
    return _with_column(df, text_col, ids_col, "array<int>", model_file, lambda codec, texts: _id_lists(codec.encode([t or "" for t in texts])))


def decode_ids(df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds ``text_col`` (replacing a column of that name): the text that the ids stand for; null ids give ''."""
    return _with_column(df, ids_col, text_col, "string", model_file, lambda codec, rows: pa.array([codec.decode(r or []) for r in rows], pa.string()))
