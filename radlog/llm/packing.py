"""Cost-balanced packing of tokenized documents into training sequences.

Every task packs the documents of its own input split in windows of bounded
size: documents in descending length go to the cheapest sequence that still
has room, where a sequence costs its length plus the squares of its pieces
(attention stays within a document).  A document that fits nowhere is cut to
fill the emptiest sequence.  A window opens just enough sequences for its
tokens, so padding stays below one sequence per window, and no row is shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from radlog.llm.corpus import documents

CAPACITY = 2048
END_ID = 1
# Tokens packed at once; a longer document forms a window of its own.
WINDOW_TOKENS = 1 << 20
# Attention cost of a token pair relative to the linear cost of a token.
PAIR_COST = 1 / 1024

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once."""
    count = -(-int(lengths.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    pieces = []
    for doc in np.argsort(-lengths, kind="stable"):
        start, left = 0, int(lengths[doc])
        while left:
            fits = np.flatnonzero(room >= min(left, capacity))
            best = fits[np.argmin(cost[fits])] if len(fits) else np.argmax(room)
            n = min(left, int(room[best]))
            pieces.append((int(doc), start, n, int(best), capacity - int(room[best])))
            room[best] -= n
            cost[best] += n + PAIR_COST * n * n
            start, left = start + n, left - n
    return pieces


@lru_cache(maxsize=1)
def byte_bpe(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary, merges and special tokens of a byte-level ``tokenizers`` file.

    It gives the same ids as that library at several times its speed.
    """
    state = json.loads(tokenizer_json)
    to_byte = _byte_alphabet()
    special = {t["content"]: t["id"] for t in state["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in piece): i for piece, i in state["model"]["vocab"].items()
             if piece not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _encode(text: str, tokenizer_json: str) -> np.ndarray:
    """Ids of ``text``; one with blank runs too long for the fast encoder goes to the slower library."""
    try:
        return byte_bpe(tokenizer_json).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)


def _windows(batches: Iterator[pa.RecordBatch], tokenizer_json: str) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and tokens of documents, in runs of about ``WINDOW_TOKENS`` tokens."""
    ids, tokens, total = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            found = _encode(text.as_py() or "", tokenizer_json)
            ids.append(doc_id.as_py())
            tokens.append(np.append(found, np.uint32(END_ID)).astype("<u4"))
            total += len(tokens[-1])
            if total >= WINDOW_TOKENS:
                yield ids, tokens
                ids, tokens, total = [], [], 0
    if ids:
        yield ids, tokens


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Pieces of the tokenized ``docs`` with their places in the training sequences.

    ``tokenizer_json`` is the content of a byte-level tokenizer file.  Every
    document gets an end id after its tokens, so null and empty texts are one
    token long.  Repeated rows are packed as often as they come; an empty table
    gives no pieces; columns other than ``doc_id`` and ``text`` are not used.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The upper half of a sequence id is the input split, so ids are unique.
        first = TaskContext.get().partitionId() << 32
        for ids, tokens in _windows(batches, tokenizer_json):
            lengths = np.array([len(t) for t in tokens])
            pieces = pack(lengths)
            doc, start, length, sequence, offset = np.array(pieces, np.int64).T
            crc = [zlib.crc32(tokens[d][s:s + n].tobytes()) for d, s, n, _, _ in pieces]
            yield pa.record_batch(
                [pa.array([ids[d] for d in doc], pa.int64()), start, length, pa.array(crc, pa.int64()),
                 lengths[doc], sequence + first, offset],
                [c.split()[0] for c in PIECES.split(", ")])
            first += int(sequence.max()) + 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, PIECES)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Content of tokenizer file ``name`` in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed with the 50k byte-level vocabulary."""
    return pack_documents(documents(spark, folder), read_tokenizer("byte_bpe_50k.json"))
