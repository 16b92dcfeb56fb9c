"""Tests for URL parsing, rule matching and host reputation. All hosts are fictitious."""

import random

import pytest

from aislepulse.llm.queries import URL_RULES
from aislepulse.llm.url_filter import filter_urls
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import create_df

# Page counts per host: (good, bad, unlabelled).
HOSTS = {
    **{f"s{i}.farm.test": (1, 19, 1) for i in range(8)},
    **{f"s{i}.press.test": (19, 1, 1) for i in range(8)},
    "huge.press.test": (1_500, 60, 500),
    "hacked.press.test": (10, 190, 1),
    "unlucky.press.test": (0, 1, 1),
    "new.farm.test": (0, 0, 1),
    "user@S0.Farm.test.:8080": (0, 0, 1),
    "www.shop.co.uk": (0, 0, 1),
    "192.0.2.7": (0, 0, 1),
    "spam.example.org": (0, 100, 1),
}

URLS = {
    "HTTPS://WWW.Example.ORG/es/É?x=/y": (
        "www.example.org",
        "/es/É",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org?next=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://É.com/fr/"
    + "x" * 50_000: ("É.com", "/fr/" + "x" * 50_000, "com/fr/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def get_url_verdicts(spark, pages, labels):
    pages = with_conflicting_columns(
        create_df(spark, pages, "page_id bigint, url string")
    )
    labels = with_conflicting_columns(
        create_df(spark, labels, "page_id bigint, bad int")
    )
    return collect_by_id(filter_urls(pages, labels, URL_RULES))


def get_host_verdicts(spark, counts_by_host):
    """Run the URL filter on generated pages and return one result row per host."""
    host_labels = [
        (host, label)
        for host, counts in counts_by_host.items()
        for label, count in zip((0, 1, None), counts)
        for _ in range(count)
    ]
    pages = [
        (page_id, f"http://{host}/{page_id}")
        for page_id, (host, _) in enumerate(host_labels)
    ]
    verdicts = get_url_verdicts(
        spark,
        pages,
        [(page_id, label) for page_id, (_, label) in enumerate(host_labels)],
    )
    assert len(verdicts) == len(pages)
    return {host: verdicts[page_id] for page_id, (host, _) in enumerate(host_labels)}


def test_longest_matching_rule_applies_without_labels(spark):
    pages = [*enumerate(URLS), *enumerate(URLS), (None, "http://a.org/")]
    verdicts = get_url_verdicts(spark, pages, [(None, 1), (0, None)])
    assert [tuple(verdicts[page_id][1:5]) for page_id in sorted(verdicts)] == list(
        URLS.values()
    )


def test_domain_reputation_propagates_to_hosts(spark):
    verdicts = get_host_verdicts(spark, HOSTS)

    blocked_hosts = {host for host, page in verdicts.items() if page.verdict == "block"}
    assert blocked_hosts == {host for host in HOSTS if "farm" in host.lower()} | {
        "hacked.press.test"
    }
    assert verdicts["spam.example.org"].bad_rate_bound > 0.8
    assert verdicts["user@S0.Farm.test.:8080"].labelled_pages == 20
    assert verdicts["huge.press.test"].bad_rate == pytest.approx(60 / 1_560, abs=0.002)
    assert [verdicts[host].domain for host in ("www.shop.co.uk", "192.0.2.7")] == [
        "shop.co.uk",
        "192.0.2.7",
    ]


def test_shrinkage_error_is_close_to_known_prior_error(spark):
    rng = random.Random(0)
    true_rates = {f"s{i}.blogs.test": rng.betavariate(2, 8) for i in range(400)}
    bad_counts = {
        host: rng.binomialvariate(6, rate) for host, rate in true_rates.items()
    }
    verdicts = get_host_verdicts(
        spark, {host: (6 - count, count, 0) for host, count in bad_counts.items()}
    )

    def sum_squared_errors(estimator):
        return sum((estimator(host) - rate) ** 2 for host, rate in true_rates.items())

    shrinkage_error = sum_squared_errors(lambda host: verdicts[host].bad_rate)
    assert shrinkage_error < 0.6 * sum_squared_errors(lambda host: bad_counts[host] / 6)
    assert shrinkage_error < 1.1 * sum_squared_errors(
        lambda host: (bad_counts[host] + 2) / 16
    )
    assert (
        sum(verdicts[host].bad_rate_bound > rate for host, rate in true_rates.items())
        <= 30
    )
