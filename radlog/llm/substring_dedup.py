"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of a given length that also starts anywhere else
is removed.  The suffixes that begin with such strings are found blockwise:

1. Each document is sampled at the positions of a difference cover.  For any
   two equal strings, whatever their positions, the cover has a sample at the
   same offset in both, close enough to their start that the
   sample's bytes remain.  Samples are ranked by those bytes, one bucket at a time.
2. Only suffixes that start just before a sample whose rank is shared can be
   repeated.  They are sorted by a key of their first bytes, again
   one bucket at a time, and equal neighbours are the repeats.

A task holds one block of documents or one bucket of keys.  A block sends each
key once however often it holds it, so a passage shared by very many documents
puts at most one key per block into its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import documents


class Cover(NamedTuple):
    """Length of repeated strings to remove, and a perfect difference set to sample them by.

    Each offset modulo ``period`` is the difference of two ``members``.
    """

    length: int
    period: int
    members: tuple[int, ...]

    @property
    def sample_length(self) -> int:
        return self.length - self.period + 1

    def positions(self, length: int) -> np.ndarray:
        """Sampled positions in a document of ``length`` bytes, and some beyond."""
        return _cover_up_to(self, 1 << (length // self.period + 1).bit_length())


BYTES_400 = Cover(400, 307, (0, 1, 3, 44, 56, 61, 67, 75, 82, 91, 95, 124, 160, 178, 200, 210, 237, 262))
# No longer than a passage of 51 words with three letters each; common sentences are shorter.
BYTES_200 = Cover(200, 133, (1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128))

# Bytes of text in a block, and of text hashed at once within a task.
BLOCK_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
# Bytes sent of each key: fewer for samples, where a false match only costs time.
SAMPLE_KEY_BYTES, SUFFIX_KEY_BYTES = 6, 8

MULTIPLIER = 6364136223846793005
KEYS = "bucket int, block long, samples boolean, keys binary"


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random odd number for each byte value, the same in all tasks."""
    return np.random.default_rng(400).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(count: int, base: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Slice:
    """Some whole documents of a block as one run of bytes, with keys of its strings."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, cover: Cover):
        self.data, self.ends, self.cover = data, ends, cover
        self.starts = np.concatenate([[0], ends[:-1]])
        size = max(SLICE_BYTES, 1 << int(len(data)).bit_length()) + 1
        self.inverse = _powers(size, pow(MULTIPLIER, -1, 2 ** 64))
        sums = np.cumsum(_byte_values()[data] * _powers(size, MULTIPLIER)[:len(data)], dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def keys(self, positions: np.ndarray, length: int) -> np.ndarray:
        """64-bit keys of the strings of ``length`` bytes at ``positions``."""
        h = (self.sums[positions + length] - self.sums[positions]) * self.inverse[positions]
        for shift, factor in ((31, 0x9E3779B97F4A7C15), (29, 0xBF58476D1CE4E5B9)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(32))

    def samples(self) -> np.ndarray:
        """Positions of the cover from which a sample's bytes remain in a long enough document."""
        cover = self.cover.positions(int((self.ends - self.starts).max(initial=0)))
        found = [cover[:np.searchsorted(cover, end - start - self.cover.sample_length, side="right")] + start
                 for start, end in zip(self.starts, self.ends) if end - start >= self.cover.length]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def sample_keys(self, positions: np.ndarray) -> np.ndarray:
        return self.keys(positions, self.cover.sample_length) & np.uint64(2 ** 64 - 2 ** (64 - 8 * SAMPLE_KEY_BYTES))

    def suffixes_before(self, samples: np.ndarray) -> np.ndarray:
        """Positions whose strings to compare hold one of ``samples`` within the first period."""
        change = np.zeros(len(self.data) + 1, np.int32)
        document = np.searchsorted(self.ends, samples, side="right")
        first = np.maximum(samples - self.cover.period + 1, self.starts[document])
        last = np.minimum(samples, self.ends[document] - self.cover.length)
        np.add.at(change, first[last >= first], 1)
        np.add.at(change, last[last >= first] + 1, -1)
        return np.flatnonzero(np.cumsum(change[:-1]) > 0)


@lru_cache(maxsize=2)
def _cover_up_to(cover: Cover, periods: int) -> np.ndarray:
    return (np.arange(periods)[:, None] * cover.period + np.array(cover.members)).ravel()


def _slices(table: pa.Table, cover: Cover) -> Iterator[Slice]:
    """The texts of ``table`` in order, as slices of whole documents."""
    texts = table.column("text").cast(pa.large_binary()).combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, side="right")) - 1)
        yield Slice(data[offsets[i]:offsets[j]], offsets[i + 1:j + 1] - offsets[i], cover)
        i = j


def _holds(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of ``values`` is in ``ordered``."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    return ordered[np.minimum(at, len(ordered) - 1)] == values


def _changes(ordered: np.ndarray) -> np.ndarray:
    """Whether each of ``ordered`` differs from the one before it."""
    changes = np.ones(len(ordered), bool)
    changes[1:] = ordered[1:] != ordered[:-1]
    return changes


def _twice(keys: np.ndarray) -> np.ndarray:
    """Those of ``keys`` that occur twice or more, once each and in order."""
    ordered = np.sort(keys)
    again = ordered[~_changes(ordered)]
    return again[_changes(again)]


def _pack(keys: np.ndarray, width: int) -> bytes:
    """The leading ``width`` bytes of ordered keys, byte position by byte position, as these compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpack(packed: bytes, width: int) -> np.ndarray:
    keys = np.zeros((len(packed) // width, 8), np.uint8)
    keys[:, :width] = np.frombuffer(packed, np.uint8).reshape(width, -1).T
    return keys.view(">u8").ravel().astype(np.uint64)


def _buckets_of(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The buckets of ordered ``keys``, and the keys that fall into each."""
    bucket = ((keys >> np.uint64(40)) * np.uint64(buckets) >> np.uint64(24)).astype(np.int32)
    found, first = np.unique(bucket, return_index=True)
    return found, np.split(keys, first[1:]) if len(keys) else []


def _key_rows(block: int, keys: list[np.ndarray], samples: bool, buckets: int) -> pa.Table:
    """The distinct ``keys`` of a block in order, one row for each bucket that gets any."""
    width = SAMPLE_KEY_BYTES if samples else SUFFIX_KEY_BYTES
    # Sorted, as np.unique may hash instead, which takes many times as long.
    ordered = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    found, parts = _buckets_of(ordered[_changes(ordered)], buckets)
    n = len(found)
    return pa.table([pa.array(found, pa.int32()), pa.array([block] * n, pa.int64()),
                     pa.array([samples] * n, pa.bool_()), pa.array([_pack(k, width) for k in parts], pa.binary())],
                    ["bucket", "block", "samples", "keys"])


def _replies(keys: DataFrame, samples: bool) -> DataFrame:
    """For each row of ``keys`` one bit per key: whether another block has it too."""
    width = SAMPLE_KEY_BYTES if samples else SUFFIX_KEY_BYTES

    def ranked(table: pa.Table) -> pa.Table:
        sent = [_unpack(k.as_py(), width) for k in table.column("keys")]
        shared = _twice(np.concatenate(sent))
        bits = [np.packbits(_holds(shared, k)).tobytes() for k in sent]
        return table.set_column(3, "keys", pa.array(bits, pa.binary()))

    return keys.groupBy("bucket").applyInArrow(ranked, KEYS)


def _shared(keys: list[np.ndarray], replies: pa.Table, samples: bool, buckets: int) -> list[np.ndarray]:
    """Whether each of the ``keys`` of a block occurs twice in it or also in another block."""
    ordered = np.concatenate([np.zeros(0, np.uint64), *keys])
    order = np.argsort(ordered)
    ordered = ordered[order]
    first = np.flatnonzero(_changes(ordered))
    counts = np.diff(first, append=len(ordered))
    shared = counts > 1
    found, parts = _buckets_of(ordered[first], buckets)
    ends = np.cumsum([len(p) for p in parts])
    places = {b: slice(end - len(p), end) for b, p, end in zip(found.tolist(), parts, ends.tolist())}
    for bucket, of_samples, bits in zip(*(replies.column(c).to_pylist() for c in ("bucket", "samples", "keys"))):
        if of_samples == samples:
            place = places[bucket]
            count = place.stop - place.start
            shared[place] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=count).astype(bool)
    result = np.empty(len(order), bool)
    result[order] = np.repeat(shared, counts)
    return np.split(result, np.cumsum([len(k) for k in keys])[:-1])


def _candidates(table: pa.Table, replies: pa.Table, buckets: int, cover: Cover) -> Iterator[tuple[Slice, np.ndarray]]:
    """Each slice of a block with the positions of suffixes that may be repeated."""
    samples, keys = [], []
    for part in _slices(table, cover):
        samples.append(part.samples())
        keys.append(part.sample_keys(samples[-1]))
    shared = _shared(keys, replies, True, buckets)
    for part, at, repeated in zip(_slices(table, cover), samples, shared):
        yield part, part.suffixes_before(at[repeated])


def _cut(part: Slice, repeated: np.ndarray, whole_characters: bool) -> tuple[np.ndarray, ...]:
    """Kept bytes of a slice, and for each document the number kept, removed and of removed runs."""
    counts = np.zeros(len(part.data) + 1, np.int64)
    counts[repeated + 1] = 1
    counts = np.cumsum(counts)
    length = part.cover.length
    removed = counts[1:] > 0
    removed[length:] = counts[length + 1:] > counts[1:-length]
    if whole_characters and removed.any():
        character = np.cumsum((part.data & 0xC0) != 0x80)
        broken = np.zeros(int(character[-1]) + 1, bool)
        broken[character[removed]] = True
        removed = broken[character]
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    inner = part.starts[part.starts < part.ends]
    begins[inner] = removed[inner]
    total = np.concatenate([[0], np.cumsum(removed)])
    runs = np.concatenate([[0], np.cumsum(begins)])
    n_removed = total[part.ends] - total[part.starts]
    return part.data[~removed], part.ends - part.starts - n_removed, n_removed, runs[part.ends] - runs[part.starts]


def cut_repeats(docs: DataFrame, whole_characters: bool = False, cover: Cover = BYTES_400) -> DataFrame:
    """``docs`` with ``kept``, the bytes of ``text`` that no repeated string of ``cover.length`` bytes covers.

    Also adds ``n_bytes``, ``n_removed`` and ``n_spans``, the number of removed
    runs; columns of these names are replaced.  With ``whole_characters`` a
    character that would be cut apart is removed as well.  Null and empty texts
    have no bytes; repeated rows and whole copies lose all their text if it is
    long enough; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    added = ("n_bytes", "n_removed", "n_spans", "kept", "_block")
    docs = docs.drop(*added).withColumn("text", F.coalesce("text", F.lit("")))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) + 1
    buckets = min(1 << 20, max(blocks, 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))))
    first = "doc_id" if "doc_id" in docs.columns else "text"
    blocked = docs.withColumn("_block", F.pmod(F.xxhash64(first, "text"), F.lit(blocks)))

    def sample(table: pa.Table) -> pa.Table:
        keys = [s.sample_keys(s.samples()) for s in _slices(table, cover)]
        return _key_rows(table.column("_block")[0].as_py(), keys, True, buckets)

    def suffixes(table: pa.Table, replies: pa.Table) -> pa.Table:
        keys = [s.keys(at, cover.length) for s, at in _candidates(table, replies, buckets, cover)]
        return _key_rows(table.column("_block")[0].as_py() if len(table) else 0, keys, False, buckets)

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        slices, positions, keys = [], [], []
        for part, at in _candidates(table, replies, buckets, cover):
            slices.append(part)
            positions.append(at.astype(np.int32))
            keys.append(part.keys(at, cover.length))
            part.sums = None  # eight times the room of the text, and not needed again
        shared = _shared(keys, replies, False, buckets)
        parts = [_cut(s, at[repeated], whole_characters) for s, at, repeated in zip(slices, positions, shared)]
        data, kept, removed, spans = (np.concatenate(x) for x in zip(*parts))
        offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        column = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return (table.drop_columns(["_block"]).append_column("n_bytes", pa.array(kept + removed))
                .append_column("n_removed", pa.array(removed)).append_column("n_spans", pa.array(spans))
                .append_column("kept", column))

    shared = _replies(blocked.groupBy("_block").applyInArrow(sample, KEYS), samples=True)
    sent = blocked.groupBy("_block").cogroup(shared.groupBy("block")).applyInArrow(suffixes, KEYS)
    replies = shared.union(_replies(sent, samples=False))
    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return blocked.groupBy("_block").cogroup(replies.groupBy("block")).applyInArrow(cut, schema)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of every row of the ``documents`` table."""
    return cut_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
