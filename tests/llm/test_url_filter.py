"""The URLs in this module are synthetic test data."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from haulkpi.llm.queries import URL_RULES
from haulkpi.llm.url_filter import Rule, filter_urls, score_shapes
from tests.llm.corpus import prose
from tests.llm.frames import frame

SCHEMA = "page_id bigint, url string"

MATCHED_URLS = {
    "HTTP://WWW.Example.COM/en/?/#b": (
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/en/x#y": ("example.com", "/en/x", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "ftp://É.net/es/http://b.com/": ("É.net", "/es/http://b.com/", "net/es/", "block"),
}
UNMATCHED_URLS = {
    "http://example.com": ("example.com", ""),
    "http://example.com?q=/en/": ("example.com", ""),
    "http://example.net/esx/": ("example.net", "/esx/"),
    "http://a.org/" + "x" * 20_000: ("a.org", "/" + "x" * 20_000),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def test_applies_rules_with_edge_case_rows_and_column_name_collisions(spark):
    rows = [*enumerate([*MATCHED_URLS, *UNMATCHED_URLS]), (None, None), (None, None)]
    pages_df = frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["host", "shape"], F.lit(1))
    )
    results = filter_urls(pages_df, URL_RULES).collect()
    assert Counter((row.page_id, row.url) for row in results) == Counter(rows)
    for row in results:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        expected = MATCHED_URLS.get(row.url) or (
            *UNMATCHED_URLS[row.url],
            None,
            model_verdict,
        )
        assert (row.host, row.path, row.rule, row.verdict) == expected
    assert filter_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_allows_all_urls_without_rules(spark):
    (row,) = filter_urls(frame(spark, [(1, "http://a.org/")], SCHEMA), []).collect()
    assert (row.rule, row.verdict, row.block_probability) == (None, "allow", 0)


def test_log_ratios_match_reference(spark):
    shapes = [(prose(n, 1 + n % 4) + "😀\n"[: n % 3], n % 3, n % 2) for n in range(40)]
    folds = {
        shape: zlib.crc32(shape.encode()) % 5
        for shape, *counts in shapes
        if any(counts)
    }

    def trigrams(shape):
        padded = f"\x02\x02{shape}\x03"
        return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]

    def mean_log_probability(shape, count_index):
        counts_by_context = defaultdict(Counter)
        for example in shapes:
            if example[count_index] and folds[example[0]] != folds.get(shape):
                for context, character in trigrams(example[0]):
                    for start in range(3):
                        counts_by_context[context[start:]][character] += example[
                            count_index
                        ]
        total = 0
        for context, character in trigrams(shape):
            prob = 1 / 128
            for next_counts in filter(
                None, (counts_by_context[context[start:]] for start in (2, 1, 0))
            ):
                prob = (next_counts[character] + len(next_counts) * prob) / (
                    next_counts.total() + len(next_counts)
                )
            total += math.log(prob)
        return total / len(trigrams(shape))

    scores_df = score_shapes(
        frame(spark, shapes, "shape string, allow bigint, block bigint"), order=3
    )
    expected = {
        s: mean_log_probability(s, 2) - mean_log_probability(s, 1) for s, _, _ in shapes
    }
    assert dict(scores_df.select("shape", "log_ratio").collect()) == pytest.approx(
        expected, abs=1e-8
    )


def test_classifies_unmatched_urls_by_shape(spark):
    topics = {
        "good": "news science history garden recipe library".split(),
        "bad": "casino jackpot bonus pills winner bets".split(),
    }
    rows = [
        (
            label == "bad",
            f"https://{host}/{prose(seed, 4, topics[label]).replace(' ', '-')}/{seed}",
        )
        for label in topics
        for seed, host in enumerate([f"{label}.test"] * 150 + ["other.example"] * 50)
    ]
    rules = [Rule("allow", "good.test"), Rule("block", "bad.test")]
    pages_df = frame(spark, [(int(is_bad), url) for is_bad, url in rows], SCHEMA)
    unmatched_rows = filter_urls(pages_df, rules).filter("rule is null").collect()
    assert len(unmatched_rows) == 100
    assert sum((row.verdict == "block") == row.page_id for row in unmatched_rows) >= 95
