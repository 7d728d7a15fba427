"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are mapped to classes: insult, threat, target, negation and reported
speech.  Small transducers each rewrite classes by what stands before them: an
insult beside a target counts more, a threat needs a target after it, and
negation or reported speech before either takes most of the weight away.  They
are composed into two, one for each reading direction.  A document's score is
the chance of the label given the sum over its clauses.

Insults are learned from labelled documents as words and word beginnings whose
log-odds for the label are high; a short list of common insults is added.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import documents, materialize, read_corpus_table

TOXIC_FROM = 0.7
# The lexicon is learned from at most this many labelled documents.
LABELLED_ROWS = 20_000
# Least log-likelihood ratio of a learned entry; chance associations stay far below.
LEAST_EVIDENCE = 30.0
# Largest weight of a match: one insult alone leaves a document below the threshold.
LARGEST_WEIGHT = 2.5
BEGINNINGS = (4, 5, 6)

# Common words of each class in the languages of the corpus.
INSULTS = "idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting trash".split()
THREATS = "kill hurt destroy beat shoot burn stab töten umbringen schlagen tuer frapper matar golpear".split()
TARGETS = ("you your yours he she him her they them du dich euch ihr sie "
           "tu toi vous lui eux tú ti usted ustedes").split()
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais ne nunca jamás".split()
REPORTS = ("said says wrote writes called reported quoted sagte schrieb nannte "
           "dit disait écrit appelé dijo escribió llamó").split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "other", "insult", "threat", "target", "negation", "report"
AIMED_INSULT, AIMED_THREAT, DENIED_INSULT, TOLD_INSULT = "aimed insult", "aimed threat", "denied insult", "told insult"
# Share of a word's weight that counts, by its class in the end.
SHARES = {INSULT: 1.0, AIMED_INSULT: 1.5, DENIED_INSULT: 0.3, TOLD_INSULT: 0.4, AIMED_THREAT: 1.0}
THREAT_WEIGHT = 1.0
# A negation or a target reaches this many words; reported speech holds to the clause's end.
REACH = 3

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
# A colon ends no clause, as it often stands between a reporting verb and what was said.
CLAUSE_END = re.compile(r"[.!?;\n]")


class Transducer(NamedTuple):
    """Rewrites a sequence of classes: ``steps`` maps (state, class) to (next state, new class)."""

    start: Hashable
    steps: dict[tuple[Hashable, str], tuple[Hashable, str]]

    def rewrite(self, classes: Iterable[str]) -> list[str]:
        state, found = self.start, []
        for kind in classes:
            state, kind = self.steps[state, kind]
            found.append(kind)
        return found


def after(triggers: set[str], changes: dict[str, str], reach: int | None = REACH) -> Transducer:
    """Applies ``changes`` to the ``reach`` classes after a trigger, or to all after it.  A state is what is left of the reach."""
    kinds = {OTHER, THREAT, TARGET, NEGATION, REPORT, *SHARES}
    steps = {}
    for left in range((reach or 1) + 1):
        for kind in kinds:
            passed = left if reach is None else max(left - 1, 0)
            steps[left, kind] = ((reach or 1) if kind in triggers else passed, changes.get(kind, kind) if left else kind)
    return Transducer(0, steps)


def compose(first: Transducer, *others: Transducer) -> Transducer:
    """One transducer that does what the given ones do one after the other."""
    if not others:
        return first
    second = compose(*others)
    start = (first.start, second.start)
    steps, reached = {}, [start]
    for state in reached:  # grows
        for kind in {k for _, k in first.steps}:
            left, between = first.steps[state[0], kind]
            right, out = second.steps[state[1], between]
            steps[state, kind] = ((left, right), out)
            if (left, right) not in reached:
                reached.append((left, right))
    return Transducer(start, steps)


# Read from the end of a clause: what stands before a target.
BACKWARDS = compose(after({TARGET}, {INSULT: AIMED_INSULT}), after({TARGET, INSULT, AIMED_INSULT}, {THREAT: AIMED_THREAT}))
# Read from the start: what stands after a target, a negation or a reporting verb.
FORWARDS = compose(
    after({TARGET}, {INSULT: AIMED_INSULT}),
    after({NEGATION}, {INSULT: DENIED_INSULT, AIMED_INSULT: DENIED_INSULT, AIMED_THREAT: OTHER}),
    after({REPORT}, {INSULT: TOLD_INSULT, AIMED_INSULT: TOLD_INSULT, AIMED_THREAT: OTHER}, reach=None))


class Lexicon(NamedTuple):
    """Insult weights of whole words and of word beginnings, and the label's log-odds."""

    words: dict[str, float]
    beginnings: dict[str, float]
    prior: float

    def weight(self, word: str) -> float:
        found = [self.beginnings.get(word[:n], 0.0) for n in BEGINNINGS if len(word) > n]
        return max(self.words.get(word, 0.0), *found, 0.0)


class Grammar:
    """The composed transducers with a lexicon; remembers which short tokens can match."""

    REMEMBERED, REMEMBERED_LENGTH = 300_000, 40

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.fixed = {w: c for ws, c in ((TARGETS, TARGET), (NEGATIONS, NEGATION), (REPORTS, REPORT), (THREATS, THREAT)) for w in ws}
        self.matching: dict[str, bool] = {}

    def matches(self, token: str) -> bool:
        """Whether a blank-free token holds an insult or a threat."""
        found = self.matching.get(token)
        if found is None:
            found = any(self.lexicon.weight(w) or self.fixed.get(w) == THREAT for w in WORD.findall(token))
            if len(token) <= self.REMEMBERED_LENGTH:
                if len(self.matching) >= self.REMEMBERED:
                    self.matching.clear()
                self.matching[token] = found
        return found

    def clause(self, text: str) -> float:
        """Weight of what the transducers match in one clause."""
        words = WORD.findall(text)
        weights = [self.lexicon.weight(w) for w in words]
        classes = [INSULT if weight else self.fixed.get(w, OTHER) for w, weight in zip(words, weights)]
        if INSULT not in classes and THREAT not in classes:
            return 0.0
        classes = FORWARDS.rewrite(reversed(BACKWARDS.rewrite(reversed(classes))))
        return sum(SHARES.get(kind, 0.0) * (weight or THREAT_WEIGHT) for kind, weight in zip(classes, weights))

    def score(self, text: str | None) -> float:
        """Chance from 0 to 1 that ``text`` is toxic."""
        text = (text or "").lower()
        total = 0.0
        if any(map(self.matches, set(text.split()))):
            total = sum(map(self.clause, CLAUSE_END.split(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.lexicon.prior + total))))


def _signature(text: str) -> int:
    """A value that near copies mostly share: the least hash of their word triples."""
    words = text.split()
    return min((int.from_bytes(hashlib.blake2b(" ".join(words[i:i + 3]).encode(), digest_size=7).digest(), "big")
                for i in range(max(1, len(words) - 2))), default=0)


def _features(text: str) -> set[str]:
    words = set(WORD.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n}


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """Lexicon learned from ``labels`` (``doc_id, toxic``) and the texts of ``docs``.

    At most ``rows`` labelled documents are used, chosen by a hash of their id,
    and copies among them count once.  Rows with a null id or label teach
    nothing; without labels the lexicon is the list of common insults.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    # At most ``rows`` pairs of numbers are sent to all tasks.
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = [_signature(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(signatures, pa.int64()), batch.column("text"), batch.column("toxic")],
                                  ["signature", "text", "toxic"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter, Counter] = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(_features(text))
                counts[toxic][""] += 1
            names = list(counts[0] | counts[1])
            yield pa.record_batch([pa.array(names, pa.string()), pa.array([counts[1][n] for n in names], pa.int64()),
                                   pa.array([counts[0][n] for n in names], pa.int64())],
                                  ["feature", "toxic", "clean"])

    single = (labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(signed, "signature long, text string, toxic int").dropDuplicates(["signature", "toxic"]))
    counts = materialize(single.select("text", "toxic").mapInArrow(counted, "feature string, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic >= 3 or feature = ''"))
    totals = counts.where("feature = ''").first()
    toxic, clean = (totals.toxic, totals.clean) if totals else (0, 0)
    share = toxic / max(toxic + clean, 1)
    telling = counts.where("feature != ''").where(_evidence(share) >= LEAST_EVIDENCE)
    return _lexicon({r.feature: (r.toxic, r.clean) for r in telling.collect()}, toxic, clean)


def _lexicon(counts: dict[str, tuple[int, int]], toxic: int, clean: int) -> Lexicon:
    words, beginnings = dict.fromkeys(INSULTS, LARGEST_WEIGHT), {}
    for feature, (t, c) in counts.items():
        weight = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        if weight > 2:
            target = beginnings if feature.endswith("*") else words
            target[feature.rstrip("*")] = min(weight, LARGEST_WEIGHT)
    return Lexicon(words, beginnings, math.log((toxic + 1) / (clean + 9)))


def _evidence(share: float) -> Column:
    """Log-likelihood ratio of a feature's counts against independence of the label, which ``share`` of the texts have."""
    n = F.col("toxic") + F.col("clean")
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (n * F.lit(s)))).otherwise(0.0) for c, s in (("toxic", share), ("clean", 1 - share))]
    return 2 * (parts[0] + parts[1])


def score_documents(docs: DataFrame, lexicon: Lexicon, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` and ``toxicity``, a score from 0 to 1.

    Null, empty and wordless texts get the score of a text without matches.
    Every row is scored alone, so repeated rows score alike; an empty table
    gives an empty result; a column named ``toxicity`` is replaced.
    """
    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = Grammar(lexicon)
        for series in texts:
            yield series.map(grammar.score).astype("float64")

    return docs.select(*[c for c in keep if c != "toxicity"], scored("text").alias("toxicity"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """Lexicon from the ``labels`` and ``documents`` tables, without the held-out documents."""
    labels = read_corpus_table(spark, folder, "labels", "doc_id", "toxic").where(~is_held_out())
    return learn_lexicon(documents(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction for every row of the ``documents`` table."""
    scores = score_documents(documents(spark, folder), learned_lexicon(spark, folder))
    return scores.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))
