"""Tests for URL rules (hand-written cases) and host reputation formulas. All hosts are fictional."""

import math

import numpy as np
import pytest

from stakewatch.llm import queries, tables, url_filter
from stakewatch.llm.url_filter import compute_host_reputation, classify_urls
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)

PAGES = "page_id LONG, url STRING"
OUTCOMES = "url STRING, bad BOOLEAN"
LONG_PATH = "/en/" + "x" * 200_000
RULE_CASES = {
    "https://WWW.Example.NET/en/A?x=/#y": (
        "www.example.net",
        "/en/A",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
    "http://example.net?/en/": ("example.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "x://a.example.com/de/b://c": (
        "a.example.com",
        "/de/b://c",
        "example.com/de/",
        "block",
    ),
    "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
    "http://É.org/fr/#top": ("É.org", "/fr/", "org/fr/", "allow"),
    f"http://example.net{LONG_PATH}": (
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    **dict.fromkeys(["example.net/", "", None], ("", "", None, "allow")),
}


def make_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    pages = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, total) in host_counts.items()
        for n in range(total)
    ]
    return make_df(spark, [*pages, ("http://unjudged.test/", None)], OUTCOMES)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_longest_matching_rule_takes_precedence(spark):
    rows = [*enumerate(RULE_CASES), *[(None, "http://net/")] * 2]
    pages = with_conflicting_columns(make_df(spark, rows, PAGES))
    classified = classify_urls(
        pages,
        compute_host_reputation(pages, make_outcomes_df(spark, {})),
        queries.URL_RULES,
    )
    assert_conflicting_columns_preserved(classified)
    assert "Python" not in get_query_plan(classified)
    assert_same_rows(
        classified["page_id", "host", "path", "rule", "verdict"].collect(),
        ((page_id, *RULE_CASES[url]) for page_id, url in rows),
    )


def test_verdict_uses_host_and_domain_history(spark):
    host_counts = {f"{host}.good{n}.co.uk": (2, 40) for n in range(8) for host in "abc"}
    host_counts |= {f"{host}.farm.co.uk": (38, 40) for host in "abc"}
    host_counts |= {"unlucky.good0.co.uk": (1, 1), "alone.test": (30, 30)}
    expected_verdicts = {
        "a.good0.co.uk": "allow",
        "unlucky.good0.co.uk": "allow",
        "new.domain.co.uk": "allow",
        "10.0.0.1": "allow",
        "alone.test": "block",
        "user@alone.test.:8080": "block",
        "new.farm.co.uk": "block",
    }
    pages = make_df(
        spark, enumerate(f"https://{host}/" for host in expected_verdicts), PAGES
    )
    classified = classify_urls(
        pages, compute_host_reputation(pages, make_outcomes_df(spark, host_counts))
    )
    assert dict(classified["host", "verdict"].collect()) == expected_verdicts


def test_posterior_combines_suffix_domain_and_host_counts(spark, monkeypatch):
    strengths = {"suffix": 8.0, "domain": 4.0, "site": 2.0}
    monkeypatch.setattr(url_filter, "_prior_strengths", lambda _: strengths)
    host_counts = {
        "a.x.test": (3, 4),
        "b.x.test": (1, 5),
        "y.test": (2, 6),
        "z.example": (0, 4),
    }
    reputation = compute_host_reputation(
        make_df(spark, [], PAGES), make_outcomes_df(spark, host_counts)
    )
    row = reputation.where("site = 'a.x.test'").first()
    domain_strength = 4 * 14 / (4 + 14 + 1)
    host_strength = 2 * (5 + domain_strength) / (2 + 5 + domain_strength + 1)
    domain_rate = (1 + domain_strength * (2 + 8 * 6.5 / 20) / 14) / (
        5 + domain_strength
    )
    alpha = 3 + host_strength * domain_rate
    beta = 1 + host_strength * (1 - domain_rate)
    mean = alpha / (alpha + beta)
    stddev = math.sqrt(alpha * beta / (alpha + beta + 1)) / (alpha + beta)
    assert row[1:5] == ("x.test", "test", 4, 3)
    assert row[5:] == pytest.approx((alpha, beta, mean, mean - 1.645 * stddev))


def test_recovers_prior_strength_from_simulated_data(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 3000)
    bad_counts = rng.binomial(sizes, rng.beta(3, 9, len(sizes)))
    rows = [
        ("test", "x.test", f"h{n}", *pair)
        for n, pair in enumerate(zip(sizes, bad_counts))
    ]
    sites = make_df(
        spark,
        rows,
        "suffix STRING, domain STRING, site STRING, labelled LONG, bad LONG",
    )
    assert url_filter._prior_strengths(sites)["site"] == pytest.approx(12, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    pages = make_df(spark, [], PAGES)
    assert (
        classify_urls(
            pages, compute_host_reputation(pages, make_df(spark, [], OUTCOMES))
        ).collect()
        == []
    )


def test_every_sample_page_has_verdict_and_estimated_bad_rate(spark, sample_dir):
    classified = queries.url_verdicts(spark, sample_dir).toPandas()
    assert (
        classified.page_id.is_unique
        and len(classified) == tables.read_pages(spark, sample_dir).count()
    )
    assert set(classified.verdict[classified.rule == "net/"]) == {"block"}
    assert (
        classified.bad_rate_floor < classified.bad_rate
    ).all() and 0.1 < classified.bad_rate.mean() < 0.4
