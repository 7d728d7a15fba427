"""Near-duplicate embeddings by Euclidean p-stable hashing.

Normalised vectors are projected on random directions, and the projections,
cut into steps of fixed width, form one bucket key in each of several hash
tables.  Vectors that share a bucket are compared by their exact cosine.  A
pair counts only in the first table in which it meets.  A bucket with very
many vectors is split into blocks that are compared two at a time, so no task
holds more than two blocks, and only sums and spanning links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.components import connected_components
from radlog.llm.corpus import materialize, read_corpus_table

MIN_COSINE = 0.9
# Two vectors at the least cosine share a bucket of one table with a chance of
# 0.15, and a bucket of any table with a chance of 0.9999.
TABLES = 60
PROJECTIONS = 15
STEP = 3.0
# Vectors in a block; a larger bucket is split.
BLOCK = 512
SEED = 10

GROUP = ["table", "bucket", "dimensions", "low", "high"]


def _units(vectors: np.ndarray) -> np.ndarray:
    """Rows of ``vectors`` scaled to length one in double precision."""
    values = vectors.astype(np.float64)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def signatures(units: np.ndarray) -> np.ndarray:
    """One 32-bit bucket number for each row of ``units`` and each table."""
    rng = np.random.default_rng([SEED, units.shape[1]])
    directions = rng.normal(size=(units.shape[1], TABLES * PROJECTIONS))
    offsets = rng.uniform(0, STEP, TABLES * PROJECTIONS)
    steps = np.floor((units @ directions + offsets) / STEP).astype(np.int64).astype(np.uint64)
    mixed = np.zeros((len(units), TABLES), np.uint64)
    for part in np.moveaxis(steps.reshape(len(units), TABLES, PROJECTIONS), 2, 0):
        mixed = (mixed ^ part) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _lists(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch.column("dimensions").to_numpy()
        for n in np.unique(lengths):
            part = batch.filter(pa.array(lengths == n))
            found = signatures(_units(_lists(part.column("embedding"), part.num_rows)))
            yield pa.record_batch([part.column("vector_key"), part.column("dimensions"), pa.array(list(found), pa.list_(pa.int32()))],
                                  ["vector_key", "dimensions", "signature"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows of one group in a sorted stream of batches."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.array([table.column(k).to_numpy() for k in GROUP])
        cuts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[:, start])
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def _component_labels(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest key that each key reaches over the links from ``a`` to ``b`` (both ways present)."""
    labels = keys.copy()
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, before[b])
        if (labels == before).all():
            return labels


def _compare(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked keys of one block or pair of blocks, their new neighbours and component labels."""
    table, low, high = (group.column(c)[0].as_py() for c in ("table", "low", "high"))
    keys, copies, block = (group.column(c).to_numpy() for c in ("vector_key", "copies", "part"))
    units = _units(_lists(group.column("embedding"), len(keys)))
    near = np.triu(units @ units.T >= MIN_COSINE, 1)
    if low != high:
        near &= block[:, None] != block
    a, b = np.nonzero(near)
    if len(a):
        # Signatures are worked out again for linked vectors only, which is cheaper than sending them along.
        linked, places = np.unique(np.concatenate([a, b]), return_inverse=True)
        marks = signatures(units[linked])
        x, y = places[:len(a)], places[len(a):]
        for earlier in range(table):
            new = marks[x, earlier] != marks[y, earlier]
            x, y = x[new], y[new]
        a, b = linked[np.concatenate([x, y])], linked[np.concatenate([y, x])]
    neighbours = np.bincount(a, copies[b], len(keys)).astype(np.int64)
    found = neighbours > 0
    return keys[found], neighbours[found], _component_labels(keys, a, b)[found]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _groups(batches):
        keys, neighbours, labels = _compare(group)
        if len(keys):
            yield pa.record_batch([pa.array(keys), pa.array(neighbours), pa.array(labels)],
                                  ["vector_key", "neighbours", "label"])


def find_links(vectors: DataFrame) -> DataFrame:
    """``vector_key, neighbours, label`` for what each comparison of blocks finds.

    ``vectors`` holds distinct usable vectors: ``vector_key, copies,
    embedding, dimensions``.  The neighbours of a key add up over its rows, and
    its labels are keys that it is connected with.
    """
    signed = materialize(vectors.select("vector_key", "dimensions", "embedding")
                         .mapInArrow(_signed, "vector_key long, dimensions int, signature array<int>"))
    places = signed.select("vector_key", "dimensions", F.posexplode("signature").alias("table", "bucket"))
    bucket = ["table", "bucket", "dimensions"]
    # Buckets of one vector drop out here, before any vector is sent to them.
    sizes = materialize(places.groupBy(*bucket).count().where("count > 1")
                        .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("vector_key"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    members = (places.join(sizes, bucket).withColumn("part", own)
               .select(*bucket, "vector_key", "part", F.inline(pairs).alias("low", "high")))
    carried = vectors.select("vector_key", "copies", "embedding")
    return (members.join(carried, "vector_key").repartition(*GROUP).sortWithinPartitions(*GROUP)
            .mapInArrow(_linked, "vector_key long, neighbours long, label long"))


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    Rows of ``vec_id, embedding`` are linked at a cosine of ``MIN_COSINE`` or
    more; equal vectors are compared once and counted as often as they occur.
    ``component_id`` is the smallest ``vec_id`` reachable over links.  Vectors
    that are null, empty, zero or hold a null or non-finite number link with
    nothing; an empty table gives an empty result; other columns are not used.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x.cast("double"))))
    usable = (F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)), F.lit(False))
              & F.coalesce((size > 0) & (size < float("inf")), F.lit(False)))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", usable.alias("usable"),
                          F.xxhash64("embedding").alias("vector_key"))
    distinct = materialize(rows.where("usable").groupBy("vector_key").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least_id"), F.first("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding")))
    links = materialize(find_links(distinct))
    counts = links.groupBy("vector_key").agg(F.sum("neighbours").alias("neighbours"))
    labels = connected_components(links.select("vector_key", "label"), "vector_key", "label")
    rooted = materialize(
        distinct.select("vector_key", "copies", "least_id").join(counts, "vector_key", "left")
        .join(labels.withColumnRenamed("node", "vector_key"), "vector_key", "left")
        .select("vector_key", "least_id", F.coalesce("component", "vector_key").alias("component"),
                (F.coalesce("neighbours", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = materialize(rooted.groupBy("component").agg(F.min("least_id").alias("component_id")))
    classes = materialize(rooted.join(least, "component").select("vector_key", "n_links", "component_id"))
    key = F.when(F.col("usable"), F.col("vector_key"))
    found = rows.select("vec_id", key.alias("vector_key")).join(classes, "vector_key", "left")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the ``embeddings`` table."""
    return near_duplicate_vectors(read_corpus_table(spark, folder, "embeddings", "vec_id", "embedding"))
