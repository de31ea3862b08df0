"""Tests for URL rules and host reputation against hand-computed results. All hosts and pages are synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import collect_by_id, create_df, generate_words
from tests.support import values
from watchthrough.llm.queries import URL_RULES
from watchthrough.llm.url_filter import (
    filter_urls,
    compute_host_reputation,
    label_by_quality,
)


def create_labelled_df(spark, rows):
    return create_df(spark, rows, url="string", good="bool")


def test_longest_matching_rule_wins_and_default_is_allow_without_labels(spark):
    cases = {
        "https://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "ftp://example.com/de/1#://x.org/fr/": (
            "example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "http://a.com/" + "x" * 200_000: ("a.com", "/" + "x" * 200_000, None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df(spark, [(url,) for url in [*cases, *cases]], url="string")
    extra_columns = {
        name: F.lit("mine") for name in ("host", "verdict", "rows", "given", "_salt")
    }
    results = filter_urls(
        pages_df.withColumns(extra_columns), create_labelled_df(spark, []), URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == cases
    assert [row.rows for row in results] == ["mine"] * 2 * len(cases)


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark):
    label_counts = {f"h{n}.spam.co.uk": (1, 19) for n in range(8)} | {
        "fine.spam.co.uk": (300, 3)
    }
    label_counts |= {f"h{n}.good{n % 4}.co.uk": (19, 1) for n in range(24)} | {
        "unlucky.good1.co.uk": (0, 1)
    }
    rows = [
        (f"http://{host}/", n < good)
        for host, (good, bad) in label_counts.items()
        for n in range(good + bad)
    ]
    rows += [
        (f"http://h{n}.junk.com/", False) for n in range(10) for _ in range(20)
    ] + [("http://new.org/", None)]
    expected = {
        "h1.spam.co.uk": "block",
        "fine.spam.co.uk": "allow",
        "unlucky.good1.co.uk": "allow",
        "unseen.junk.com": "block",
        "user@unseen.junk.com.:8080": "block",
        "new.org": "allow",
    }
    pages_df = create_df(
        spark,
        [(f"http://{host}/",) for host in expected] + [("http://new.org/",)] * 5_000,
        url="string",
    )
    results = filter_urls(pages_df, create_labelled_df(spark, rows)).collect()
    assert {row.host: row.verdict for row in results} == expected
    assert len(results) == len(expected) + 5_000


def test_shrinkage_reduces_mse_and_upper_bounds_cover_true_rates(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(6, 3, 60)
    true_rates = {
        f"h{h}.d{d}.com": rng.beta(20 * rate, 20 - 20 * rate)
        for d, rate in enumerate(domain_rates)
        for h in range(15)
    }
    samples = {
        host: rng.random(rng.integers(1, 20)) < rate
        for host, rate in true_rates.items()
    }
    rows = [(host, bool(good)) for host, labels in samples.items() for good in labels]
    reputations = collect_by_id(
        compute_host_reputation(create_df(spark, rows, host="string", good="bool")),
        "host",
    )
    shrinkage_mse = np.mean(
        [
            (reputations[host].reputation - rate) ** 2
            for host, rate in true_rates.items()
        ]
    )
    assert shrinkage_mse < 0.3 * np.mean(
        [(samples[host].mean() - rate) ** 2 for host, rate in true_rates.items()]
    )
    assert (
        0.9
        < np.mean(
            [reputations[host].upper_bound >= rate for host, rate in true_rates.items()]
        )
        < 0.99
    )


def test_labels_pages_by_visible_text_and_handles_empty_input(spark):
    text = " ".join(generate_words(random.Random(2), 80))
    rows = [
        ("a", f"<p>{text}</p>&copy;"),
        ("b", f"<SCRIPT>{text}</script><!-- {text}"),
        ("c", None),
        ("d", ""),
    ]
    pages_df = create_df(spark, rows, url="string", html="string")
    assert values(label_by_quality(pages_df)) == [
        ("a", True),
        ("b", False),
        ("d", False),
    ]
    assert filter_urls(
        pages_df.limit(0), label_by_quality(pages_df.limit(0)), URL_RULES
    ).isEmpty()
