"""Phrases whose words occur together far more often than apart.

Every phrase of up to five words is counted over the whole corpus with count
transducers: acyclic automata that read a phrase word by word and put out how
often it occurs.

1. Words are counted.  Those too rare for any frequent phrase are left out of
   the next pass by a bit table of fixed size; a rare word that it lets
   through costs time and changes nothing.
2. Each task builds transducers from the sorted phrases of its texts, one for
   each range of phrases.  Equal beginnings share their states.  Pairs of words
   come first; longer phrases are read only where each pair in them is frequent,
   as no phrase occurs more often than its pairs.
3. The transducers of a range are united and their counts added.  A phrase
   that begins a bound between ranges has a part of its count in each, and
   these parts are added last, so no word or phrase is too common for a task.
4. Frequent phrases are composed with the counts of their parts, which gives
   the score of each cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlog.llm.corpus import materialize, read_corpus_table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

# Bits of a table of words, or pairs of words, that may be part of a frequent phrase.
SIEVE_BITS = 1 << 25
# Factor of the first word's checksum in that of a pair.
PAIR_FACTOR = 31
BITMAP_BITS = 1 << 15
# Words from which a task builds transducers at once, and phrases in a range of them.
SHARD_WORDS = 2_000_000
RANGE_PHRASES = 1_000_000
# Phrases sampled for each range; every SAMPLES_A_RANGE-th sample in order is a bound.
SAMPLES_A_RANGE = 10
# Characters of counted words that a task holds, and bytes of text split at once.
HELD_CHARS = 8_000_000
SLICE_BYTES = 4 << 20

BREAK = b"."
SPLIT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 9)

Phrase = tuple[bytes, ...]


class CountTransducer(NamedTuple):
    """States by depth: each reads ``words[word]`` from state ``parent`` above and puts out ``count``.

    The states of a depth are in the order of their phrases.
    """

    words: list[bytes]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]


def _words(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased words of a text, with a ``BREAK`` where punctuation or a line end stands."""
    text, start = text.translate(SPLIT), 0
    while start < len(text):
        end = len(text)
        if end - start > SLICE_BYTES:
            end = text.find(b" ", start + SLICE_BYTES)
            end = len(text) if end < 0 else end
        yield text[start:end].replace(BREAK, b" . ").split()
        start = end


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        yield from ((lang, text.as_py() or b"") for lang, text in zip(batch.column("lang").to_pylist(), texts))


def _counted_words(batches: Iterator[pa.RecordBatch], sample_every: int) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and one in ``sample_every`` phrases."""
    counts: dict[str, Counter[bytes]] = defaultdict(Counter)
    samples: list[tuple[str, bytes]] = []
    held, skip = 0, sample_every // 2

    def rows() -> pa.RecordBatch:
        found = [(lang, word, n, False) for lang, words in counts.items() for word, n in words.items() if word != BREAK]
        found += [(lang, phrase, 1, True) for lang, phrase in samples]
        columns = zip(*found) if found else ([], [], [], [])
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.int64(), pa.bool_()))],
                               ["lang", "phrase", "n", "sample"])

    for lang, text in _texts(batches):
        for words in _words(text):
            known = len(counts[lang])
            counts[lang].update(words)
            held += (len(counts[lang]) - known) * (sum(map(len, words)) // max(1, len(words)) + 1)
            for i in range(skip, len(words), sample_every):
                samples.append((lang, b" ".join(words[i:i + LONGEST]).split(BREAK)[0].strip()))
            skip = (skip - len(words)) % sample_every
            if held > HELD_CHARS:
                yield rows()
                counts.clear()
                samples.clear()
                held = 0
    yield rows()


def _checksum(word: Column) -> Column:
    return F.crc32(F.concat("lang", F.lit(" "), word).cast("binary"))


def _sieve(phrases: DataFrame, checksum: Column) -> np.ndarray:
    """Bits that are set at the ``checksum`` of each of ``phrases``."""
    bitmaps = phrases.select((checksum % SIEVE_BITS).alias("cell")).groupBy(F.floor(F.col("cell") / BITMAP_BITS).alias("number")).agg(
        F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits"))
    sieve = np.zeros((SIEVE_BITS // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
    for number, bits in bitmaps.collect():
        sieve[number] = np.frombuffer(bits, np.uint8)
    return sieve.ravel()


def _passes(sieve: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    cells = checksums % SIEVE_BITS
    return (sieve[cells >> 3] >> (cells & 7) & 1).astype(bool)


class _Shard(dict):
    """Numbers of the words of one language in a shard, and its texts as such numbers; 0 is a break."""

    def __init__(self, lang: str, sieve: np.ndarray):
        self.lang, self.sieve, self.start = lang, sieve, zlib.crc32(f"{lang} ".encode())
        self.words, self.checksums, self.texts = [BREAK], [0], [np.zeros(1, np.int32)]
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        checksum = zlib.crc32(word, self.start)
        cell = checksum % SIEVE_BITS
        number = len(self.words) if self.sieve[cell >> 3] >> (cell & 7) & 1 else 0
        if number:
            self.words.append(word)
            self.checksums.append(checksum)
        self[word] = number
        return number

    def add(self, text: bytes) -> int:
        parts = [np.fromiter(map(self.__getitem__, words), np.int32, len(words)) for words in _words(text)]
        self.texts += [*parts, np.zeros(1, np.int32)]
        return sum(map(len, parts))

    def transducers(self, bounds: list[Phrase], pairs: np.ndarray | None) -> Iterator[tuple[int, CountTransducer]]:
        """A transducer for each range between ``bounds`` that holds any phrase of the shard.

        It reads pairs of words, or with the sieve of frequent ``pairs`` longer phrases made of them.
        """
        order = np.array(sorted(range(1, len(self.words)), key=self.words.__getitem__), np.int64)
        words = [BREAK, *[self.words[i] for i in order]]
        rank = np.zeros(len(words), np.int32)
        rank[order] = np.arange(1, len(words))
        ids = np.concatenate(self.texts)
        paired = (ids[:-1] > 0) & (ids[1:] > 0)
        if pairs is not None:
            checksums = np.array(self.checksums, np.int64)[ids]
            paired &= _passes(pairs, PAIR_FACTOR * checksums[:-1] + checksums[1:])
        ids = np.concatenate([rank[ids], np.zeros(LONGEST, np.int32)])
        paired = np.concatenate([paired, np.zeros(LONGEST, bool)])
        starts = np.flatnonzero(paired if pairs is None else paired[:-1] & paired[1:])
        columns = [ids[starts], ids[starts + 1]]
        for k in range(2, 2 if pairs is None else LONGEST):
            columns.append(np.where((columns[-1] > 0) & paired[starts + k - 1], ids[starts + k], 0))
        in_order = np.lexsort(columns[::-1])
        columns = [c[in_order] for c in columns]

        def phrase(i: int) -> Phrase:
            return tuple(words[c[i]] for c in columns if c[i])

        first = 0
        while first < len(starts):
            number = bisect_right(bounds, phrase(first))
            end = len(starts)
            if number < len(bounds):
                end = bisect_left(range(len(starts)), bounds[number], first, key=phrase)
            yield number, _from_sorted(words, [c[first:end] for c in columns])
            first = end


def _from_sorted(words: list[bytes], columns: list[np.ndarray]) -> CountTransducer:
    """Transducer of sorted phrases, given as one column of word numbers for each place in them."""
    used = np.unique(np.concatenate(columns))
    used = used[used > 0]
    changed = np.zeros(len(columns[0]), bool)
    above, levels = np.zeros(len(changed), np.int32), []
    for column in columns:
        changed[0] = True
        changed[1:] |= column[1:] != column[:-1]
        begins = np.flatnonzero(changed)
        counts = np.diff(begins, append=len(changed))
        real = column[begins] > 0
        begins = begins[real]
        levels.append((above[begins], np.searchsorted(used, column[begins]).astype(np.int32), counts[real].astype(np.int32)))
        state = np.zeros(len(changed), np.int32)
        state[begins] = 1
        above = np.cumsum(state, dtype=np.int32) - 1
    return CountTransducer([words[i] for i in used], levels)


def _union(parts: list[CountTransducer]) -> CountTransducer:
    """One transducer that puts out the sums of the counts of all ``parts``."""
    words = sorted(set().union(*[p.words for p in parts]))
    number = {w: i for i, w in enumerate(words)}
    numbers = [np.array([number[w] for w in p.words], np.int64) for p in parts]
    above, levels = [np.zeros(1, np.int64)] * len(parts), []
    for depth in range(len(parts[0].levels)):
        arcs = [p.levels[depth] for p in parts]
        keys = [a[parent] * len(words) + n[word] for a, n, (parent, word, _) in zip(above, numbers, arcs)]
        states, merged = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.zeros(len(states), np.int64)
        np.add.at(counts, merged, np.concatenate([c for _, _, c in arcs]))
        levels.append((states // len(words), states % len(words), counts))
        above = np.split(merged, np.cumsum([len(k) for k in keys])[:-1])
    return CountTransducer(words, levels)


def _packed(transducer: CountTransducer) -> list[bytes]:
    """The state columns, byte position by byte position, as these compress well; parents as steps."""
    columns = [a for parent, word, count in transducer.levels for a in (np.diff(parent, prepend=0), word, count)]
    return [a.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes() for a in columns]


def _unpacked(words: bytes, states: list[bytes]) -> CountTransducer:
    columns = [np.frombuffer(s, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel() for s in states]
    parents = [np.cumsum(c, dtype=np.int64) for c in columns[::3]]
    return CountTransducer(words.split(b" "), list(zip(parents, columns[1::3], columns[2::3])))


def _path(transducer: CountTransducer, phrase: Phrase) -> Iterator[int]:
    """The states that reading ``phrase`` passes through, one for each depth."""
    state = 0
    for (parents, words, _), word in zip(transducer.levels, phrase):
        number = bisect_left(transducer.words, word)
        if number == len(transducer.words) or transducer.words[number] != word:
            return
        first, end = np.searchsorted(parents, [state, state + 1])
        state = int(first + np.searchsorted(words[first:end], number))
        if state == end or words[state] != number:
            return
        yield state


def _frequent(transducer: CountTransducer, bounds: list[Phrase], least: int) -> Iterator[tuple[bytes, int]]:
    """Pairs, or longer phrases if it reads any, that occur ``least`` times, and those that begin one of the ``bounds``."""
    chosen = [set(np.flatnonzero(counts >= least).tolist()) for _, _, counts in transducer.levels]
    for bound in bounds:
        for depth, state in enumerate(_path(transducer, bound)):
            chosen[depth].add(state)
    for depth in range(min(2, len(chosen) - 1), len(chosen)):
        for state in chosen[depth]:
            phrase, at = [], state
            for parents, words, _ in transducer.levels[depth::-1]:
                phrase.append(transducer.words[words[at]])
                at = parents[at]
            yield b" ".join(reversed(phrase)), int(transducer.levels[depth][2][state])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT,
                  range_phrases: int = RANGE_PHRASES) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of all phrases found ``least`` times, and ``lang, total`` of all words.

    Phrases have up to ``LONGEST`` words and don't cross punctuation or line
    ends.  A task unites the transducers of about ``range_phrases`` phrases.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    count = partial(_counted_words, sample_every=max(1, range_phrases // SAMPLES_A_RANGE))
    counted = materialize(docs.mapInArrow(count, "lang string, phrase binary, n long, sample boolean")
                          .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "sample").agg(F.sum("n").alias("n")))
    words = counted.where("not sample").drop("sample")
    frequent = words.where(F.col("n") >= least)
    sieve = _sieve(frequent, _checksum(F.col("phrase")))
    # One bound for each range comes back.
    bounds: dict[str, list[Phrase]] = defaultdict(list)
    ordered = counted.where("sample and phrase != ''").orderBy("lang", "phrase")
    for lang, phrase in (ordered.where(F.monotonically_increasing_id() % SAMPLES_A_RANGE == SAMPLES_A_RANGE - 1)
                         .select("lang", "phrase").collect()):
        bounds[lang].append(tuple(phrase.encode().split(b" ")))
    for found in bounds.values():
        found.sort()

    def built(batches: Iterator[pa.RecordBatch], pairs: np.ndarray | None) -> Iterator[pa.RecordBatch]:
        shards: dict[str, _Shard] = {}
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, shard in shards.items():
                for number, part in shard.transducers(bounds.get(lang, []), pairs):
                    yield pa.record_batch([pa.array([lang]), pa.array([number], pa.int32()), pa.array([b" ".join(part.words)]),
                                           pa.array([_packed(part)], pa.list_(pa.binary()))], ["lang", "range", "words", "states"])

        for lang, text in _texts(batches):
            if lang not in shards:
                shards[lang] = _Shard(lang, sieve)
            size += shards[lang].add(text)
            if size > SHARD_WORDS:
                yield from rows()
                shards.clear()
                size = 0
        yield from rows()

    def united(table: pa.Table) -> pa.Table:
        lang, number = table.column("lang")[0].as_py(), table.column("range")[0].as_py()
        parts = [_unpacked(words.as_py(), states.as_py()) for words, states in zip(table.column("words"), table.column("states"))]
        around = bounds.get(lang, [])[max(0, number - 1):number + 1]
        found = list(_frequent(_union(parts), around, least))
        return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "phrase": pa.array([p for p, _ in found], pa.binary()),
                         "n": pa.array([n for _, n in found], pa.int64())})

    def counted_phrases(pairs: np.ndarray | None = None) -> DataFrame:
        return (docs.mapInArrow(partial(built, pairs=pairs), "lang string, range int, words binary, states array<binary>")
                .groupBy("lang", "range").applyInArrow(united, "lang string, phrase binary, n long")
                .groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
                .where(F.col("n") >= least))

    pairs = materialize(counted_phrases())
    first, second = (_checksum(F.substring_index("phrase", " ", place)) for place in (1, -1))
    longer = counted_phrases(_sieve(pairs, PAIR_FACTOR * first + second))
    return materialize(longer.unionByName(pairs).unionByName(frequent)), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP,
                 range_phrases: int = RANGE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language of ``docs``: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two to five words that occurs ``a >= least`` times is cut in
    two parts that occur ``l`` and ``r`` times.  With ``n`` words in the
    language, ``1000 * a * n / (l * r)``, rounded down, compares ``a`` with what
    chance would give; the weakest cut counts, and of equal ones the first.
    Phrases that never occur outside one longer phrase are left to it.  Ties in
    the score go to the more frequent, then to the first phrase in byte order.

    A null language is ``und``.  Null and empty texts hold no words; repeated
    rows count each time; an empty table gives an empty result.
    """
    counts, totals = phrase_counts(docs, least, range_phrases)
    words = F.size(F.split("phrase", " "))
    phrases = counts.withColumn("words", words).where("words > 1")
    inner = (phrases.where("words > 2").select("lang", "n", F.explode(F.array(
        F.regexp_replace("phrase", " [^ ]+$", ""), F.regexp_replace("phrase", "^[^ ]+ ", ""))).alias("phrase")))
    cuts = (phrases.join(inner, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
            .withColumn("cut", F.explode(F.expr("sequence(1, words - 1)")))
            .withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"),
                          "right": F.expr("substring_index(phrase, ' ', cut - words)")}))
    composed = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
                .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
                .join(totals.withColumnRenamed("total", "n"), "lang"))
    # Products have up to 38 digits.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(16, 0))) "
                   "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    weakest = (composed.withColumn("score", score).groupBy("lang", "phrase", "a", "n")
               .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")).select("lang", "phrase", "a", "n", "least.*"))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    # First the best of each part of a language, as one language may hold most phrases.
    parted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    few = weakest.withColumn("place", F.row_number().over(parted)).where(F.col("place") <= top)
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The leading phrases of each language of the ``documents`` table."""
    return collocations(read_corpus_table(spark, folder, "documents", "lang", "text"))
