"""Spelling variants against a plain version that compares all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from radlog.llm import spelling


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) - 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(texts: list[str | None]) -> set[tuple]:
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in words if _near(w, x)] for w in words}
    forms = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    forms = {w: f if f and words[f] >= 10 * words[w] else None for w, f in forms.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_all_near_words_are_found(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abÉß÷", k=rng.randint(6, 9))) for _ in range(60)]
    for word in list(words):
        i = rng.randrange(len(word))
        words += [word[:i] + word[i + 1:], word[:i] + rng.choice("abzÿ") + word[i:], word[:i] + rng.choice("abzÿ") + word[i + 1:]]
    often = rng.choices(words, k=8_000) + ["Chained"] * 2 + ["chainad"] * 25 + ["chainadd"] * 251 + ["y" * 50_000] * 20 + ["y" * 50_001] * 2
    rng.shuffle(often)
    texts = [None, "", "short words only"] + [rng.choice([" ", "-", "1", "\n"]).join(often[i::70]) for i in range(70)]
    docs = spark.createDataFrame([(t, "x", 5) for t in texts], "text string, word string, n int").repartition(4)
    found = {tuple(r) for r in spelling.spelling_variants(spelling.word_counts(docs)).collect()}
    assert found == _plain(texts)
    assert ("chained", "chainad", "chainadd") in {r[:3] for r in found}


def test_no_words(spark):
    counts = spelling.word_counts(spark.createDataFrame([(None,), ("a few",)], "text string"))
    assert spelling.spelling_variants(counts).count() == 0
