import numpy as np
import pytest
from pyspark.sql.functions import lit

from stopwise.llm.jobs import URL_RULES, url_verdicts
from stopwise.llm.reputation import host_reputation, beta_lower_bound
from stopwise.llm.urls import UrlRule, classify_urls, is_likely_spam
from tests.llm import corpus

PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"

# All URLs and page contents in this file are synthetic test data.
EXPECTED_RULE_MATCHES = {
    "https://WWW.Example.ORG/es/1?x=/en/#y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://a.com/de/x://b.org/\n": ("a.com", "/de/x://b.org/\n", "com/de/", "block"),
    "://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
    "http://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
    "http://"
    + "a." * 50_000
    + "com/de/": ("a." * 50_000 + "com", "/de/", "com/de/", "block"),
    "file:///de/": ("", "/de/", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_pages) in counts.items()
        for page in range(n_pages)
    ]
    return spark.createDataFrame(
        [*rows, (None, True), ("http://unknown.test/", None)], OUTCOMES
    )


def test_rules_handle_edge_case_urls_duplicates_and_conflicting_columns(spark):
    pages_df = corpus.with_conflicting_columns(
        spark.createDataFrame([(None, url) for url in EXPECTED_RULE_MATCHES] * 2, PAGES)
    )
    actual = classify_urls(
        pages_df, spark.createDataFrame([], OUTCOMES), URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == EXPECTED_RULE_MATCHES
    assert len(actual) == 2 * len(EXPECTED_RULE_MATCHES) and all(
        row["row"] == row["bound"] == row["fit"] == "mine" for row in actual
    )


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark):
    counts = {
        f"h{n}.{domain}": (n_bad, 20)
        for n in range(6)
        for domain, n_bad in (("spam.co.uk", 19), ("fine.co.uk", 1))
    }
    counts |= {
        "unlucky.fine.co.uk": (2, 2),
        "lucky.spam.co.uk": (0, 1),
        "hacked.fine.co.uk": (300, 300),
    }
    expected = {
        "http://h1.spam.co.uk/": "block",
        "http://me@unseen.spam.co.uk.:8080/": "block",
        "http://hacked.fine.co.uk/": "block",
        "http://h1.spam.co.uk/vetted/": "allow",
        "http://unlucky.fine.co.uk/": "allow",
        "http://h1.fine.co.uk/": "allow",
        "http://elsewhere.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
    }
    pages_df = spark.createDataFrame(list(enumerate(expected)), PAGES)
    rules = [UrlRule("allow", "uk", "/vetted/")]
    classified_df = classify_urls(
        pages_df,
        make_outcomes_df(spark, counts),
        rules,
        max_bad_share=0.6,
        confidence=0.8,
    )
    assert {row.url: row.verdict for row in classified_df.collect()} == expected


def test_prior_is_estimated_from_host_outcomes(spark):
    rng = np.random.default_rng(0)
    n_bad = rng.binomial(30, rng.beta(3, 9, 600))
    rows = [
        (f"h{host}.example.com", page < count)
        for host, count in enumerate(n_bad.tolist())
        for page in range(30)
    ]
    reputation_df = host_reputation(
        spark.createDataFrame(
            [*rows, ("new.example.com", None)], "host string, bad boolean"
        )
    )
    posteriors = {row.host: (row.alpha, row.beta) for row in reputation_df.collect()}
    alpha, beta = posteriors["new.example.com"]
    assert (alpha, beta) == pytest.approx((3, 9), rel=0.2)
    assert posteriors["h0.example.com"] == pytest.approx(
        (alpha + n_bad[0], beta + 30 - n_bad[0])
    )


@pytest.mark.parametrize("alpha, beta", [(5, 5), (40, 3), (3, 60), (2, 1), (0.1, 1.9)])
def test_beta_lower_bound_approximates_quantile(spark, alpha, beta):
    bound = (
        spark.range(1).select(beta_lower_bound(lit(alpha), lit(beta), 1.645)).first()[0]
    )
    assert bound == pytest.approx(
        np.quantile(np.random.default_rng(0).beta(alpha, beta, 100_000), 0.05), abs=0.03
    )


def test_flags_pages_with_spam_words_or_noise(spark):
    labels = {
        "<p>Best CASINO</p>": True,
        "<p>alphabets</p>": False,
        "wow!! " * 10: True,
        "wow!! ok": False,
        None: None,
    }
    pages_df = spark.createDataFrame([(html,) for html in labels], "html string")
    assert dict(pages_df.select("html", is_likely_spam("html")).collect()) == labels


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES), spark.createDataFrame([], OUTCOMES)
        ).collect()
        == []
    )


def test_job_blocks_only_spam_hosts_and_uses_no_python_udf(spark):
    verdicts_df = url_verdicts(spark, corpus.sample_dir("0.1"))
    no_rule_verdicts = {
        (row.host, row.verdict) for row in verdicts_df.filter("rule IS NULL").collect()
    }
    spam_hosts = {
        host
        for host, _ in no_rule_verdicts
        if any(word in host for word in ("casino", "bets", "pills"))
    }
    assert (
        spam_hosts
        and {host for host, verdict in no_rule_verdicts if verdict == "block"}
        == spam_hosts
    )
    assert verdicts_df.count() == 2500 and not corpus.uses_python_udf(verdicts_df)
