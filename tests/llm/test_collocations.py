"""Phrase mining against a plain version that counts every phrase."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from radlog.llm import collocations


def _plain(docs: list[tuple[str | None, str | None]], least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    found = set()
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i:i + k]]}
        rows = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return found


@pytest.mark.parametrize("range_phrases", [10, 300, 1_000_000])
def test_all_phrases_are_counted(spark, range_phrases):
    rng = random.Random(3)
    words = ["the", "of", "Of", "é", "ß-1", "\x1c", "漢字", *[f"w{i}" for i in range(12)]]
    docs = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", "\t", ", ", "\n", "."])
                                                          for _ in range(rng.randint(0, 400)))) for _ in range(60)]
    docs += [("en", None), ("en", ""), ("en", " .\n"), ("en", "new york city hall " * 50), (None, "x" * 200_000), ("fr", "a " * 30_000), docs[0]]
    table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(5)
    found = collocations.collocations(table, least=8, top=40, range_phrases=range_phrases)
    assert {tuple(r) for r in found.collect()} == _plain(docs, 8, 40)


def test_large_products_are_exact(spark, monkeypatch):
    n = 6_000_000_000_000
    counts = spark.createDataFrame([("en", "a b", n // 3), ("en", "a", n // 3 + 1), ("en", "b", n // 3 + 7)], "lang string, phrase string, n long")
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (counts, spark.createDataFrame([("en", n)], "lang string, total long")))
    row = collocations.collocations(counts).first()
    assert row.score == 1000 * (n // 3) * n // ((n // 3 + 1) * (n // 3 + 7))


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_of_rare_pairs_are_not_shuffled():
    # Each word is frequent; of the pairs only "a b" and "b c" are.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    text = " ".join(rng.choice(words) for _ in range(5000)) + " . a b c" * 20
    number = {w: zlib.crc32(w.encode(), zlib.crc32(b"en ")) for w in ("a", "b", "c")}
    pairs = np.zeros(collocations.SIEVE_BITS // 8, np.uint8)
    for first, second in ("ab", "bc"):
        cell = (collocations.PAIR_FACTOR * number[first] + number[second]) % collocations.SIEVE_BITS
        pairs[cell >> 3] |= 1 << (cell & 7)
    shard = collocations._Shard("en", np.full(collocations.SIEVE_BITS // 8, 255, np.uint8))
    shard.add(text.encode())
    (_, found), = shard.transducers([], pairs)
    assert found.words == [b"a", b"b", b"c"]
    assert [counts.tolist() for _, _, counts in found.levels] == [[20], [20], [20], [], []]
