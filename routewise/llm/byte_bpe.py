"""Byte-level BPE by tree reduction.

Token sequences of neighbouring texts form a monoid: the sequence of a joined text
follows from the sequences of its halves and a short window around the cut. A text
is halved until its parts are short, parts are encoded, and neighbours are joined.

A join re-encodes a window around the cut. The window grows until both of its ends
lie where a character that is not white space meets white space. The split pattern
takes white space only at the beginning of a match, so a match always ends there,
whatever stands on the other side; matches never look back and merges never leave
their match. Hence all tokens outside the window are final.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.llm.shared import worker_object

#: The split pattern of the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_STABLE = re.compile(r"(?<=\S)(?=[ \t\n\r\f\v])")

TOKENS = "doc_id long, token_ids array<int>"


class TreeCodec:
    """Encode and decode texts of any length by the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, leaf_chars: int = 2048, window_chars: int = 32):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._leaf = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self._bytes = {rank: len(token) for token, rank in table.items()}
        self.leaf_chars, self.window_chars = max(leaf_chars, 1), max(window_chars, 1)

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``, the same as encoding it in one piece."""
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self._leaf.encode_ordinary(text[start:end])
        cut = (start + end) // 2
        return self._join(text, start, cut, end, self._encode(text, start, cut), self._encode(text, cut, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        reach = self.window_chars
        while True:  # leftwards to the last stable place before the cut
            low = max(start, cut - reach)
            places = [m.start() for m in _STABLE.finditer(text, max(low - 1, start), cut) if m.start() > low]
            if places or low == start:
                low = places[-1] if places else start
                break
            reach *= 2
        reach = self.window_chars
        while True:  # rightwards to the first one behind it
            high = min(end, cut + reach)
            place = _STABLE.search(text, cut + 1, high)
            if place or high == end:
                high = place.start() if place else end
                break
            reach *= 2
        keep, over = len(left), len(text[low:cut].encode())
        while over > 0:
            keep -= 1
            over -= self._bytes[left[keep]]
        skip, over = 0, len(text[cut:high].encode())
        while over > 0:
            over -= self._bytes[right[skip]]
            skip += 1
        return left[:keep] + self._leaf.encode_ordinary(text[low:high]) + right[skip:]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a token sequence: halves are decoded and put together."""
        if len(ids) <= self.leaf_chars:
            return self._leaf.decode_bytes(ids)
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


def _codec(ranks: bytes) -> TreeCodec:
    return worker_object(f"codec-{zlib.crc32(ranks)}", lambda: TreeCodec(ranks))


def encode_texts(docs: DataFrame, ranks: bytes, text: str = "text") -> DataFrame:
    """Token ids of every document.

    ``ranks`` is the content of a rank file. Returns (doc_id, token_ids) with one row
    per input row, repeated ids included; a null or empty text has no tokens. Other
    columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary: a few megabytes at most

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # workers are reused, with what earlier tasks left behind
        codec = _codec(shared.value)
        for batch in batches:
            for part in _parts(batch):
                ids = [codec.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "token_ids"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col(text)).mapInArrow(encode, TOKENS)


def decode_tokens(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The bytes of every token sequence: (doc_id, token_ids) becomes (doc_id, token_ids, decoded)."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # workers are reused, with what earlier tasks left behind
        codec = _codec(shared.value)
        for batch in batches:
            for part in _parts(batch):
                texts = [codec.decode(ids.as_py() or []) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.binary())],
                    names=["doc_id", "token_ids", "decoded"],
                )

    return tokens.select("doc_id", "token_ids").mapInArrow(decode, TOKENS + ", decoded binary")


def _parts(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Short slices of a batch, so that few decoded rows are in memory at a time."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))


def token_digests(decoded: DataFrame) -> DataFrame:
    """Number of tokens and SHA-256 of the ids (decimal, joined by blanks) and of the decoded bytes."""
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def rank_file(path: str) -> bytes:
    """The content of a rank file."""
    with open(path, "rb") as f:
        return f.read()
