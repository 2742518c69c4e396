"""Token counts of whole texts, long ones encoded in overlapping chunks.

An encoding with offsets takes many times the memory of its text, so a long text is encoded chunk by
chunk.  A chunk may begin inside a word, where its first tokens differ from those of the whole text.
Splitting into words runs from left to right and looks only ahead, so as soon as a word of the new
chunk begins where a word of the chunk before it begins, all that follows agrees with the whole text:
the counts are spliced there.  Words close to the end of a chunk do not count as common starts, since
what follows might have changed them.  Where an overlap holds no common start (one endless word, say),
it is widened, in the end back to the last splice, which needs no alignment.

This holds for byte-level tokenizer definitions, whose splitting looks ahead by a character or two and
whose added tokens are plain strings.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.pieces import encoder_for, read_definition

CHUNK_CHARS = 100_000
OVERLAP_CHARS = 400
#: Rows that are counted at a time.
ROWS = 500


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library gives them for whole texts, without special tokens around them."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        from tokenizers import Tokenizer, processors

        self.whole = encoder_for(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # a word then starts at its space
        self.chunk, self.overlap = chunk, overlap
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.unsettled = 8 + max((len(token.content) for token in added), default=0)

    def count(self, text: str) -> int:
        return self.count_long(text) if len(text) > self.chunk else len(self.whole.encode(text)) // 4

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    @staticmethod
    def word_starts(encoding, begin: int, low: int, high: int) -> dict[int, int]:
        """Where words begin between ``low`` and ``high`` in the text, each with its first token; ``begin`` is the chunk's."""
        token = encoding.char_to_token(max(0, low - begin))
        starts = {}
        while token is not None and 0 < token < len(encoding):
            at = begin + encoding.token_to_chars(token)[0]
            if at > high:
                break
            if at >= low and encoding.token_to_word(token) != encoding.token_to_word(token - 1):
                starts[at] = token
            token += 1
        return starts

    def count_long(self, text: str) -> int:
        """Splices chunks; ``settled`` is the last splice, from whose token ``first`` on tokens are still to be counted."""
        total = first = settled = begin = 0
        end = min(len(text), self.chunk)
        encoding = self._encode(text[:end])
        while end < len(text):
            width = self.overlap
            while True:
                start = max(settled, end - width)
                stop = min(len(text), start + width + self.chunk)
                following = self._encode(text[start:stop])
                if start == settled:
                    splice = (settled, first, 0)
                    break
                here = self.word_starts(encoding, begin, start + 1, end - self.unsettled)
                there = self.word_starts(following, start, start + 1, end - self.unsettled)
                common = min(here.keys() & there.keys(), default=None)
                if common is not None:
                    splice = (common, here[common], there[common])
                    break
                width *= 4
            settled, last, next_first = splice
            total += last - first
            first, begin, end, encoding = next_first, start, stop, following
        return total + len(encoding) - first


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` (``doc_id, text``; other columns are ignored).

    A null text counts as empty, with no bytes and no tokens.  Repeated rows are each counted.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))

    def count(batches):
        counter = TokenCounter(definition.value)
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, whole.num_rows, ROWS)):
            counts = pa.array([counter.count(text.as_py()) for text in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), counts], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
