"""Whole texts to token ids by the merge rules of a ``tokenizers`` definition, run by ``tiktoken``.

Two kinds of definition are known: byte-level BPE, and lower-casing BPE whose words carry an end mark.
``tiktoken`` joins the pair with the lowest rank first, which is what both do when their token ids are
taken as ranks.  An end mark becomes the byte 0, put behind every word of the text.

The two libraries' Unicode tables may differ in rare characters.  Texts with characters beyond
``SETTLED``, in which they are known to agree, are left to the ``tokenizers`` library.
"""

from __future__ import annotations

import json

import regex

WORD_END = "</w>"
SETTLED = regex.compile("[\x01-ʯ‐-‧€]*")

_BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class MergeEncoder:
    """Ids of texts for which ``covers`` is true, as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        import tiktoken

        content = json.loads(definition)
        model, letters = content["model"], _byte_letters()
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.word_end = model["end_of_word_suffix"] == WORD_END
        ranks = {}
        for piece, i in model["vocab"].items():
            if piece not in self.special:
                ended = self.word_end and piece.endswith(WORD_END)
                ranks[bytes(letters[c] for c in (piece.removesuffix(WORD_END) if ended else piece)) + b"\0" * ended] = i
        if self.word_end:
            self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        pattern = "[^\0]*\0" if self.word_end else _BYTE_WORDS
        self.ids = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens=self.special)

    @staticmethod
    def knows(definition: str) -> bool:
        """Whether ``definition`` is of one of the two kinds."""
        content = json.loads(definition)
        words, lower = content["pre_tokenizer"], content["normalizer"]
        if words["type"] == "ByteLevel":
            return lower is None and words["use_regex"] and not words["add_prefix_space"]
        return lower is not None and content["model"]["end_of_word_suffix"] == WORD_END

    def covers(self, text: str) -> bool:
        return SETTLED.fullmatch(text) is not None and not (self.word_end and any(s in text for s in self.special))

    def encode(self, text: str) -> bytes:
        if self.word_end:
            text = "\0".join([*self.words.findall(text.lower()), ""])
        return self.ids.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
