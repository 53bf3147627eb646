"""Token-id files with keyed access.

A shard is two files. ``<name>.ids`` holds nothing but token ids, document after
document in ascending id order, as little-endian integers of two bytes (four for
vocabularies beyond 65,536). ``<name>.idx`` is a NumPy archive that maps a
document key to its place in the ids file: a minimal perfect hash gives the slot,
a stored 32-bit fingerprint tells foreign keys apart, and the slot holds the
offset and length. Looking up a document takes constant time at any shard size.

Tasks write shards under names of their own and report them in a manifest table.
Only shards named there count, so a task that is lost or runs twice leaves no
trace in what readers see.
"""

from __future__ import annotations

import io
import json
import uuid
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routewise.llm.passage_dedup import raw_bytes
from routewise.llm.perfect_hash import PerfectHash
from routewise.llm.shared import SharedTables, worker_object
from routewise.llm.wordhash import mix

#: The byte-level pre-tokenizer always splits between an ASCII letter and another ASCII character, and before
#: white space that follows other characters, so what lies between can be encoded one by one.
_IS_LETTER, _IS_SPACE = np.zeros(256, bool), np.zeros(256, bool)
_IS_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_IS_SPACE[list(b" \t\n\r")] = True
#: The last two bytes of white space beyond ASCII. A few other characters share them, which only makes pieces longer.
_WIDE_SPACE = np.array([int.from_bytes(c.encode()[-2:]) for c in map(chr, range(0x80, 0x3001)) if c.isspace()], np.uint16)
_CACHE_PIECES, _LEARN_AT_ONCE, _BLOCK_BYTES = 800_000, 50_000, 1 << 24

MANIFEST = "shard string, first_id long, n_docs long, n_tokens long, width int"
ENCODED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _follows_text(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is neither white space nor a control character."""
    last = raw[at - 1]
    return (last > 32) & ~np.isin(raw[at - 2].astype(np.uint16) << 8 | last, _WIDE_SPACE)


def _pieces(raw: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts as a dictionary array, and the number of pieces before each text and in all."""
    begins = np.zeros(len(raw) + 1, bool)
    letter, space = _IS_LETTER[raw], _IS_SPACE[raw]
    begins[1:-1] = letter[:-1] & ~letter[1:] & (raw[1:] < 0x80)
    gaps = np.flatnonzero(space[1:] & ~space[:-1] & ~letter[:-1]) + 1
    begins[gaps[_follows_text(raw, gaps)]] = True
    begins[offsets] = True
    bounds = np.flatnonzero(begins)
    return _binaries(bounds, raw).dictionary_encode(), np.searchsorted(bounds, offsets)


def _binaries(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The strings between neighbouring bounds in the bytes of ``data``."""
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


class PieceEncoder:
    """Encode whole texts with a byte-level tokenizer file, looking pieces up that were met before.

    A piece is a word with the white space before it, or the marks and digits that follow one. Each
    different piece of many texts is looked up once, and only new ones go through the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        vocabulary = self._tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # byte-level tokens write a byte as one character
        self._known = self._ids = pa.array([], pa.large_binary())

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and keep their ids."""
        raw, offsets = raw_bytes(pieces)
        # Words that begin with white space and do not end with it can stand in one text without touching each other.
        apart = pa.array(_IS_SPACE[raw[offsets[:-1]]] & _follows_text(raw, offsets[1:]))
        known, coded_ids = [self._known], [self._ids]
        for group, joined in ((pieces.filter(apart), True), (pieces.filter(pc.invert(apart)), False)):
            for i in range(0, len(group), _LEARN_AT_ONCE):
                part = group.slice(i, _LEARN_AT_ONCE)
                raw, offsets = raw_bytes(part)
                if joined:
                    coded = self._tokenizer.encode_batch_fast([raw.tobytes().decode()], add_special_tokens=False)[0]
                else:
                    coded = self._tokenizer.encode(part.cast(pa.large_string()).to_pylist(), is_pretokenized=True, add_special_tokens=False)
                ids = np.array(coded.ids)
                ends = np.append(0, np.cumsum(self._n_bytes[ids]))
                bounds = np.searchsorted(ends, offsets)
                if ends[-1] != offsets[-1] or (ends[bounds] != offsets).any():
                    raise ValueError("the tokenizer is not a plain byte-level one: its tokens do not add up to the text")
                known.append(part)
                coded_ids.append(_binaries(bounds * self.dtype.itemsize, ids.astype(self.dtype)))
        self._known, self._ids = pa.concat_arrays(known), pa.concat_arrays(coded_ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed integers."""
        raw, offsets = raw_bytes(pa.array(texts, pa.large_string()))
        if not len(raw):
            return [b""] * len(texts)
        pieces, firsts = _pieces(raw, offsets)
        found = pc.index_in(pieces.dictionary, self._known)
        if found.null_count:
            self._learn(pieces.dictionary.filter(found.is_null()))
            found = pc.index_in(pieces.dictionary, self._known)
        ids = self._ids.take(found)
        if len(self._known) > _CACHE_PIECES or self._known.nbytes > 4 * _BLOCK_BYTES:
            self._known, self._ids = pieces.dictionary, ids
        packed, bounds = raw_bytes(ids.take(pieces.indices))
        packed, bounds = packed.tobytes(), bounds[firsts].tolist()
        return [packed[a:b] for a, b in pairwise(bounds)]


def _encoder(tokenizer_json: str) -> PieceEncoder:
    return worker_object(f"pieces-{zlib.crc32(tokenizer_json.encode())}", lambda: PieceEncoder(tokenizer_json))


def document_keys(ids: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Hash (id, how many equal ids came before it in the shard); a missing id is a key of its own."""
    ids = np.where(missing, 0, ids)
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (missing[1:] != missing[:-1])
    place = np.arange(len(ids))
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(mix(ids.astype(np.int64).view(np.uint64)) + (repeat * 2 + missing).astype(np.uint64))


class ShardWriter:
    """One shard being written; memory holds the index, not the ids."""

    def __init__(self, folder: str, width: int):
        self.name, self.width = f"{folder}/{uuid.uuid4().hex}", width
        self._fs, path = fs.FileSystem.from_uri(self.name)
        self._path = path
        self._fs.create_dir(path.rpartition("/")[0], recursive=True)
        self._out = self._fs.open_output_stream(path + ".ids")
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._out.write(ids)
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids) // self.width)

    @property
    def n_bytes(self) -> int:
        return self._out.tell()

    def close(self) -> dict:
        self._out.close()
        missing = np.array([d is None for d in self._doc_ids], bool)
        ids = np.array([d or 0 for d in self._doc_ids], np.int64)
        lengths = np.array(self._lengths, np.int64)
        keys = document_keys(ids, missing)
        index = PerfectHash.build(keys)
        slots = index.slots(keys)
        by_slot = np.argsort(slots)
        packed = io.BytesIO()
        np.savez(
            packed, sizes=index.sizes, bits=index.bits, width=self.width, doc_ids=ids, missing=missing,
            fingerprints=(keys >> np.uint64(32)).astype(np.uint32)[by_slot],
            offsets=(np.cumsum(lengths) - lengths)[by_slot], lengths=lengths[by_slot],
        )
        with self._fs.open_output_stream(self._path + ".idx") as out:
            out.write(packed.getvalue())
        return {
            "shard": self.name, "first_id": self._doc_ids[0], "n_docs": len(ids),
            "n_tokens": int(lengths.sum()), "width": self.width,
        }


class Shard:
    """Random access to the documents of one shard."""

    def __init__(self, name: str):
        self._fs, path = fs.FileSystem.from_uri(name)
        with self._fs.open_input_stream(path + ".idx") as f:
            index = np.load(io.BytesIO(f.read()))
            self.__dict__.update({k: index[k] for k in index.files})
        self.width = int(self.width)
        self._hash = PerfectHash(self.sizes, self.bits)
        self._ids = self._fs.open_input_file(path + ".ids")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Offset and length in tokens of each document key; length -1 for a key that is not here."""
        slots = self._hash.slots(keys)
        if not len(self.fingerprints):
            return np.zeros(len(keys), np.int64), np.full(len(keys), -1)
        known = (slots >= 0) & (self.fingerprints[slots] == (keys >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.offsets[slots], 0), np.where(known, self.lengths[slots], -1)

    def read(self, offset: int, length: int) -> np.ndarray:
        """Token ids from ``offset`` on."""
        self._ids.seek(offset * self.width)
        return np.frombuffer(self._ids.read(length * self.width), f"<u{self.width}")

    def read_all(self, offsets: np.ndarray, lengths: np.ndarray, at_once: int = 1 << 22) -> Iterator[np.ndarray]:
        """The ids of many documents that follow each other, in blocks of about ``at_once`` tokens."""
        ends = offsets + lengths
        i = 0
        while i < len(offsets):
            j = max(int(np.searchsorted(ends, offsets[i] + at_once, side="right")), i + 1)
            block = self.read(int(offsets[i]), int(ends[j - 1] - offsets[i]))
            yield from (block[a:b] for a, b in zip(offsets[i:j] - offsets[i], ends[i:j] - offsets[i], strict=True))
            i = j

    def get(self, doc_id: int) -> np.ndarray | None:
        """The token ids of one document, or None if the shard has no such id."""
        offsets, lengths = self.find(document_keys(np.array([doc_id]), np.array([False])))
        return None if lengths[0] < 0 else self.read(int(offsets[0]), int(lengths[0]))


def write_token_files(
    docs: DataFrame, tokenizer_json: str, folder: str, tables: SharedTables, end_id: int = 0, shard_bytes: int = 1 << 28
) -> DataFrame:
    """Encode ``text`` of every document and write shards in ascending ``doc_id`` order.

    ``tokenizer_json`` is the content of a byte-level tokenizer file, ``folder`` a
    URI or path that all executors can write. Each document ends with ``end_id``. A
    shard closes once it holds ``shard_bytes`` bytes of ids; a longer document stays
    whole. A null text counts as empty, a null id comes first, repeated ids are kept
    one after the other, other columns are left out, and no rows make no shards.
    Returns the manifest: one row per shard with ``start``, the number of ids in all
    shards before it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)  # a vocabulary: a few megabytes at most

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        writer, done = None, []
        for batch in batches:
            block = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64) // _BLOCK_BYTES
            for i, j in pairwise([0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]):
                doc_ids, texts = (column.to_pylist() for column in batch.slice(i, j - i).columns)
                for doc_id, ids in zip(doc_ids, encoder.encode([text or "" for text in texts]), strict=True):
                    writer = writer or ShardWriter(folder, encoder.dtype.itemsize)
                    writer.add(doc_id, ids + end)
                    if writer.n_bytes >= shard_bytes:
                        done.append(writer.close())
                        writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_MANIFEST_ARROW)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = tables.write(ordered.mapInArrow(write, MANIFEST).withColumn("place", F.monotonically_increasing_id()))
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one small row per shard
    return manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("place")


_MANIFEST_ARROW = pa.schema(
    [("shard", pa.string()), ("first_id", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64()), ("width", pa.int32())]
)


def read_documents(manifest: DataFrame) -> DataFrame:
    """Look every document of the shards up by its key and describe the ids found.

    Returns doc_id, start (ids of all documents before it), n_tokens and the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row["shard"])
                offsets, lengths = shard.find(document_keys(shard.doc_ids, shard.missing))
                if (lengths < 0).any():
                    raise ValueError(f"index and ids of shard {row['shard']} disagree")
                sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in shard.read_all(offsets, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.doc_ids, mask=shard.missing), pa.array(offsets + row["start"]),
                        pa.array(lengths), pa.array(sums, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    tasks = max(manifest.sparkSession.sparkContext.defaultParallelism, 1)
    return manifest.select("shard", "start").repartition(4 * tasks, "shard").mapInArrow(read, ENCODED)


def tokenizer_text(path: str) -> str:
    """The content of a tokenizer file, checked to be JSON."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    json.loads(text)
    return text
