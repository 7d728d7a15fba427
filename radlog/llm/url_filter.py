"""Filter for page URLs: rules first, then a classifier of hosts and paths.

A rule names a host and the beginning of a path and holds for the host's
subdomains too.  URLs without a rule are judged by logistic regression on
hashed character n-grams of host and path, learned from a small labelled table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlog.llm.corpus import computed_once, read_corpus_table
from radlog.llm.labelled_urls import ORDINARY, UNWANTED

ALLOW, BLOCK = "allow", "block"
# Host and path of each rule, and its verdict.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

NGRAMS = (3, 4, 5)
WEIGHTS = 1 << 18
# The classifier is learned from at most this many labelled URLs.
LABELLED_ROWS = 10_000
STEPS, STEP_SIZE, PENALTY = 800, 10.0, 1e-4
BLOCK_FROM = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NUMBER = re.compile(r"[0-9]+")
MULTIPLIER = np.uint64(6364136223846793005)


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The part behind the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits; of equally long ones that with the longer host; else null."""
    def fits(rule: str) -> Column:
        domain, slash, beginning = rule.partition("/")
        return ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + beginning))

    longest_first = sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"), rule))
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in longest_first], F.lit(None).cast("string"))


def _features(hosts: list[str], paths: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hashed number and value of every n-gram of some hosts and paths.

    The values of a host, and of a path, are alike and have length one, so a
    long path doesn't outweigh the host.  All numbers count as the same one.
    """
    found = []
    for kind, texts in enumerate((hosts, paths)):
        parts = [b"\x02" + NUMBER.sub("0", t).encode() + b"\x03" for t in texts]
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        lengths = np.array([len(p) for p in parts], np.int64)
        row = np.repeat(np.arange(len(parts)), lengths)
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
        value = 1 / np.sqrt(np.repeat(np.maximum(len(NGRAMS) * lengths - sum(NGRAMS) + len(NGRAMS), 1), lengths))
        h = np.full(len(data), kind + 1, np.uint64)
        for k in range(max(NGRAMS)):
            h = (h ^ np.append(data[k:], np.zeros(min(k, len(data)), np.uint64))) * MULTIPLIER
            h ^= h >> np.uint64(29)
            if k + 1 in NGRAMS:
                whole = left > k
                found.append((row[whole], (h[whole] % np.uint64(WEIGHTS)).astype(np.int64), value[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _chances(hosts: list[str], paths: list[str], weights: np.ndarray) -> np.ndarray:
    row, feature, value = _features(hosts, paths)
    return 1 / (1 + np.exp(-weights[-1] - np.bincount(row, weights[feature] * value, len(hosts))))


def learn_weights(labelled: DataFrame, rows: int = LABELLED_ROWS) -> np.ndarray:
    """Weights of all n-grams, and a constant, from ``labelled`` (``url, unwanted``).

    At most ``rows`` distinct URLs are used, chosen by their hash.  Rows with a
    null teach nothing; without any rows every URL has an even chance.
    """
    examples = (labelled.where("url is not null and unwanted is not null").groupBy("url")
                .agg(F.max(F.col("unwanted").cast("int")).alias("unwanted")).orderBy(F.xxhash64("url"), "url").limit(rows)
                .select(host_of(F.col("url")), path_of(F.col("url")), "unwanted").collect())
    weights = np.zeros(WEIGHTS + 1)
    if not examples:
        return weights
    hosts, paths, unwanted = zip(*examples)
    row, feature, value = _features(hosts, paths)
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-weights[-1] - np.bincount(row, weights[feature] * value, len(hosts))))
        error = (np.array(unwanted) - chance) / len(hosts)
        weights[:-1] += STEP_SIZE * (np.bincount(feature, error[row] * value, WEIGHTS) - PENALTY * weights[:-1])
        weights[-1] += STEP_SIZE * error.sum()
    return weights


def judge_urls(pages: DataFrame, weights: np.ndarray, rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` with ``host, path, rule, chance, verdict`` for each ``url``.

    ``chance`` is the classifier's that a URL is unwanted, whatever the rules
    say.  A null URL, or one without ``://``, has an empty host and path and is
    judged like any other.  Rows are judged alone, so repeated rows get equal
    verdicts and an empty table gives an empty result; very long URLs are read
    whole; columns of these names are replaced.
    """
    rules = rules or {}

    @F.pandas_udf("double")
    def chance(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in batches:
            yield pd.Series(_chances(hosts.tolist(), paths.tolist(), weights))

    url = F.col("url")
    split = computed_once(pages.withColumns({"host": host_of(url), "path": path_of(url)}), ["host", "path"])
    judged = split.withColumns({"rule": fitting_rule(F.col("host"), F.col("path"), rules), "chance": chance("host", "path")})
    blocked = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocked))
    return judged.withColumn("verdict", F.when(F.coalesce(by_rule, F.col("chance") >= BLOCK_FROM), BLOCK).otherwise(ALLOW))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table that comes with the filter."""
    rows = [(url, True) for url in UNWANTED] + [(url, False) for url in ORDINARY]
    return spark.createDataFrame(rows, "url string, unwanted boolean")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict for every row of the ``pages`` table."""
    pages = read_corpus_table(spark, folder, "pages", "page_id", "url")
    return judge_urls(pages, learn_weights(labelled_urls(spark)), RULES).drop("url")
