"""SentencePiece encoding and decoding over a table of distinct marked words.

No piece of the vocabulary continues after a word into the next white-space
marker, so a text splits into marked words that are segmented independently.
Each task keeps a table of the distinct marked words it has met: a word is
segmented and decoded once, and a document's ids are joined from the table in
word order.  The table is emptied when it reaches a fixed size, which bounds
memory and changes no result.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from sys import getsizeof

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import documents

MARK = "▁"
# The table is emptied before a slice of texts once its words and ids take more bytes than this.
TABLE_BYTES = 64 << 20
# Texts looked up together.
SLICE_ROWS = 500


class WordTable:
    """The ids of distinct words, each word standing for itself and one marker before it.

    ``ids`` maps a word to its ids as decimal text; ``changed`` holds the
    decoded form of the words that decoding does not give back.
    """

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for i in range(self.pieces.get_piece_size()):
            if MARK in self.pieces.id_to_piece(i).lstrip(MARK):
                raise ValueError("the vocabulary has pieces that cross a white-space marker")
        self.ids: dict[str, str] = {}
        self.changed: dict[str, str] = {}
        self.bytes = 0

    def add(self, words: list[str]) -> None:
        """Segment ``words``; the encoder itself puts the marker before each."""
        found = self.pieces.encode(words, num_threads=1)
        found = [ids if w else [self.pieces.piece_to_id(MARK)] for w, ids in zip(words, found)]
        decoded = self.pieces.decode(found, num_threads=1)
        self.changed.update((w, d) for w, d in zip(words, decoded) if w != d)
        for word, ids in zip(words, found):
            self.ids[word] = ",".join(map(str, ids))
            self.bytes += getsizeof(word) + getsizeof(self.ids[word])

    def encode(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each text its ids joined by commas, and the text decoded from them."""
        if self.bytes > TABLE_BYTES:
            self.ids.clear()
            self.changed.clear()
            self.bytes = 0
        split = [marked_words(t) if t else [] for t in texts]
        if new := set().union(*split).difference(self.ids):
            self.add(list(new))
        rows = []
        for words in split:
            ids = ",".join([self.ids[w] for w in words])
            if self.changed:
                words = [self.changed.get(w, w) for w in words]
            rows.append((ids, " ".join(words)))
        return rows


def marked_words(text: str) -> list[str]:
    """Words of ``text``, each without the one marker that precedes it.

    A run of markers belongs to the word after it: its further markers stay at
    the front of that word.
    """
    words = text.replace(MARK, " ").split(" ")
    if "" not in words:
        return words
    joined, spaces = [], 0
    for word in words[:-1]:
        if word:
            joined.append(" " * spaces + word)
            spaces = 0
        else:
            spaces += 1
    joined.append(" " * spaces + words[-1])
    return joined


@lru_cache(maxsize=1)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids, decoded``: ids joined by commas and the text decoded from them.

    Null and empty texts have no ids and decode to an empty text.  Repeated
    rows are encoded as often as they come; an empty table gives an empty
    result; columns other than ``doc_id`` and ``text`` are not used.
    """
    return _encoded(docs, model, lambda ids, decoded: (ids, decoded), "ids string, decoded string")


def encode_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of what ``encode_documents`` returns."""
    def digest(ids: str, decoded: str) -> tuple[int, str, str]:
        return (ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    return _encoded(docs, model, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encoded(docs: DataFrame, model: bytes, result, schema: str) -> DataFrame:
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(model)
        for batch in batches:
            for i in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(i, SLICE_ROWS)
                rows = [result(*r) for r in table.encode([t or "" for t in part.column("text").to_pylist()])]
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, " + schema)


def read_model(name: str, folder: str | None = None) -> bytes:
    """Content of model file ``name`` in ``folder``, by default that of ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ``documents`` table encoded with the 32k piece vocabulary."""
    return encode_digests(documents(spark, folder), read_model("piece_bpe_32k.model"))
