"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes.  Two fingerprints that differ in at most two
bits share at least six bytes at the same positions, so the inverted index is
keyed by six positions and their bytes: reaching a common posting means that
the tally of shared positional bytes has reached its guaranteed minimum.  The
other two bytes bound a posting to 65,536 fingerprints however many documents
there are.  Within a posting the exact bit distance is checked, and a
spanning set of links, not every pair, is passed on to the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.components import connected_components
from radlog.llm.corpus import documents, materialize

SEED = 42
MAX_BITS = 2
BYTES = 8


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the ASCII-lower-cased word shingles of ``text``.

    Bit ``k`` is set if it is set in more than half of the shingles' hashes.
    A text of fewer words than a shingle is one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*shifted))),
                         np.uint64, len(words) - len(shifted) + 1)
    # Bit counts in blocks, so a very long text needs no array of all its bits.
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        block = hashes[i:i + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``keep`` columns and ``fingerprint`` (signed 64-bit) of each row of ``docs``."""
    rows = docs.select(F.col("doc_id").cast("long"), *keep, "text")
    kept = ["doc_id", *keep]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                 np.uint64, batch.num_rows)
            yield pa.record_batch([*map(batch.column, kept), pa.array(values.view(np.int64))], [*kept, "fingerprint"])

    return rows.mapInArrow(hashed, rows.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema)


def _spanning_links(group: list[int], flips: list[int]) -> Iterator[tuple[int, int]]:
    """Links that connect what pairs within the bit distance connect in one posting."""
    parent = {x: x for x in group}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x in group:
        for flip in flips:
            y = x ^ flip
            if y > x and y in parent and (a := root(x)) != (b := root(y)):
                parent[max(a, b)] = min(a, b)
                yield x, y


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``a, b``: links that connect all ``fingerprint`` values at most two bits apart."""
    free = list(combinations(range(BYTES), MAX_BITS))
    masks = [np.uint64(2 ** 64 - 1 - sum(0xFF << 8 * p for p in pair)).astype(np.int64).item() for pair in free]
    flips = []
    for pair in free:
        bits = [1 << 8 * p + k for p in pair for k in range(8)]
        near = bits + [x ^ y for x, y in combinations(bits, 2)]
        flips.append([int(np.uint64(f).astype(np.int64)) for f in near])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for positions, group in zip(batch.column("positions").to_pylist(), batch.column("posting").to_pylist()):
                if len(group) == 2:
                    if ((group[0] ^ group[1]) & (2 ** 64 - 1)).bit_count() <= MAX_BITS:
                        links.append(group)
                else:
                    links.extend(_spanning_links(group, flips[positions]))
            a, b = zip(*links) if links else ((), ())
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    terms = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])
    postings = (distinct.select("fingerprint", F.posexplode(terms).alias("positions", "bytes"))
                .groupBy("positions", "bytes").agg(F.collect_list("fingerprint").alias("posting"))
                .where(F.size("posting") > 1).select("positions", "posting"))
    return postings.mapInArrow(linked, "a long, b long")


def fingerprint_classes(marked: DataFrame) -> DataFrame:
    """``fingerprint, component, component_id`` for each fingerprint of the rows of ``marked``.

    ``component`` names the class and is never null; ``component_id`` is the
    smallest ``doc_id`` in it, null if none of its documents has an id.
    """
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    labels = connected_components(fingerprint_links(distinct))
    rooted = (distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")))
    rooted = materialize(rooted)
    ids = materialize(rooted.groupBy("component").agg(F.min("least_id").alias("component_id")))
    return materialize(rooted.join(ids, "component").select("fingerprint", "component", "component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` among the documents reachable
    over fingerprints at most two bits apart, the document itself included.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other; repeated rows are returned as often as they come; an empty table
    gives an empty result; other columns of ``docs`` are not used.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    return marked.join(fingerprint_classes(marked), "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table, fingerprints as 16 hex digits."""
    return near_duplicates(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
