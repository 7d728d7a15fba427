"""The URL filter: parts of URLs, rules, and the classifier on hosts that it has not seen."""

from __future__ import annotations

from pyspark.sql import functions as F

from radlog.llm import url_filter
from radlog.llm.labelled_urls import ORDINARY, UNWANTED

# Made-up URLs for the test.
URLS = [None, "", "no scheme/at all", "http://", "HTTP://WWW.Example.ORG/en/123?a#b", "https://example.org/es/1", "http://badexample.org/es/1",
        "x://a.com/fr/", "x://a.com/de", "x://a.com/de/?q=://b.org/", "x://com?/de/", "x://ö\nÄ.com/de/ß\n/e#", "x://org", "x://" + "a.b" * 100_000 + "/" + "/p" * 500_000]


def _plain(url: str | None) -> tuple[str, str, str | None]:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in url_filter.RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
            and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_rules_decide_first(spark):
    # Repeated rows, and columns named like those that the filter adds.
    pages = spark.createDataFrame([(i % 13, u, "old") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string")
    found = url_filter.judge_urls(pages, url_filter.learn_weights(pages.select("url", F.lit(None).alias("unwanted"))), url_filter.RULES)
    rows = found.collect()
    assert [(r.host, r.path, r.rule) for r in rows] == [_plain(u) for u in URLS * 2]
    # Nothing was learned, so the classifier gives every URL an even chance.
    assert {r.chance for r in rows} == {0.5}
    assert all(r.verdict == url_filter.RULES.get(r.rule, url_filter.BLOCK) for r in rows)
    none = pages.limit(0)
    assert url_filter.judge_urls(none, url_filter.learn_weights(none.select("url", F.lit(1).alias("unwanted")))).count() == 0


def test_classifier_on_unseen_urls(spark):
    rows = [(u, True) for u in UNWANTED] + [(u, False) for u in ORDINARY]
    right = 0
    for fold in range(4):
        held = spark.createDataFrame(rows[fold::4], "url string, unwanted boolean")
        rest = spark.createDataFrame([r for i, r in enumerate(rows) if i % 4 != fold], "url string, unwanted boolean")
        judged = url_filter.judge_urls(held, url_filter.learn_weights(rest))
        right += judged.where((F.col("verdict") == "block") == F.col("unwanted")).count()
    # Most hosts of a fold share no word with the others; guessing would get 57 % right.
    assert right >= 0.75 * len(rows)
