"""Token ids as the ``tokenizers`` library gives them for whole texts.

Most texts are encoded in one go by their definition's merge rules (see ``merges``).  The others are
given to the library one space-separated piece at a time.

The supported tokenizers - byte-level BPE, and BPE with word ends - never form a token across a
space that stands before a visible character.  A text can therefore be cut there, and each
distinct piece encoded once and remembered.  The memory has two generations: a full one becomes the
older one, and pieces met again move up from there.  So a worker's memory has a bound, and frequent
pieces stay in it however many rare ones the corpus holds.
"""

from __future__ import annotations

import os
import re
from array import array

from breadcast.llm.merges import MergeEncoder

REMEMBERED_PIECES = 400_000

_OPEN_SPACE = re.compile(r" (?:\s|\Z)")
_PIECE_START = re.compile(r"(?= \S)")


def tokenizer_path(name: str) -> str:
    """``name`` inside the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """A tokenizer file's content, read on the driver and broadcast to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Pieces(dict):
    """Piece -> its ids as little-endian unsigned 32-bit integers; ``lead`` stood before the piece."""

    def __init__(self, tokenizer, lead: str, plain: "_Pieces | None" = None):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.lead, self.plain = lead, self if plain is None else plain
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encoded(piece)
        if len(self) >= REMEMBERED_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def encoded(self, piece: str) -> bytes:
        if len(piece) > 1 and piece[-1] in ".," and piece[:-1].isascii() and piece[:-1].isalpha():
            return self[piece[:-1]] + self.plain[piece[-1]]
        if piece.isascii() and piece.isalpha() and piece.islower():  # one pre-token: the model alone is enough
            return array("I", [token.id for token in self.model.tokenize(self.lead.replace(" ", "Ġ") + piece)]).tobytes()
        return array("I", self.tokenizer.encode(self.lead + piece, add_special_tokens=False).ids).tobytes()


class PieceEncoder:
    """Encodes whole texts to the ids that ``tokenizer.encode(text, add_special_tokens=False)`` gives."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        self.first = _Pieces(tokenizer, "")
        joins_space = tokenizer.encode(" a", add_special_tokens=False).ids != tokenizer.encode("a", add_special_tokens=False).ids
        self.rest = _Pieces(tokenizer, " ", self.first) if joins_space else self.first
        self.merges = MergeEncoder(definition) if MergeEncoder.knows(definition) else None

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if self.merges and self.merges.covers(text):
            return self.merges.encode(text)
        return self.encode_pieces(text)

    def encode_pieces(self, text: str) -> bytes:
        """The same ids, found piece by piece."""
        if self.rest is not self.first and _OPEN_SPACE.search(text):
            return b"".join(
                self.rest[piece[1:]] if piece[0] == " " and piece[1:2].strip() else self.first[piece]
                for piece in _PIECE_START.split(text)
                if piece
            )
        start, *others = text.split(" ")
        return self.first[start] + b"".join(map(self.rest.__getitem__, others))


_encoders: dict[int, PieceEncoder] = {}


def encoder_for(definition: str) -> PieceEncoder:
    """The worker process's encoder for a tokenizer definition; tasks of one process share its memory."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
