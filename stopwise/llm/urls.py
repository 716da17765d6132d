"""URL filtering by explicit rules, with host reputation as the fallback. Uses DataFrame functions only."""

import re
from collections.abc import Sequence
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract,
    regexp_like,
    struct,
    translate,
    when,
)

from stopwise.llm.reputation import COMPOUND_SUFFIXES, host_reputation, beta_lower_bound
from stopwise.llm.tables import pack_rows, unpack_rows
from stopwise.operators.joins import balanced_join

# Keywords that flag a page as gambling, drug, loan or adult spam.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "lottery",
    "payday",
    "pills",
    "poker",
    "porn",
    "viagra",
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def _url_part(url: Column | str, group: int) -> Column:
    return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))


def extract_host(url: Column | str) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), ASCII-lowercased. Empty if there is none."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return _url_part(url, 2)


def is_likely_spam(
    html: Column | str,
    spam_words: Sequence[str] = SPAM_WORDS,
    min_noisy_words: int = 10,
) -> Column:
    """Flag an unlabelled page as spam if it contains a spam keyword or many words that end in runs of symbols.

    This is a weak label, so host reputation aggregates it over many pages. Returns null for a null page.
    """
    has_spam_word = regexp_like(
        html, lit(rf"(?i)\b(?:{'|'.join(map(re.escape, spam_words))})\b")
    )
    return has_spam_word | (
        regexp_count(html, lit(r"(?<![!#$%&*])[!#$%&*]{2,}+\s")) >= min_noisy_words
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the longest matching rule, breaking ties by longer host and then by block over allow."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `verdict` (allow or block) and `bad_share_bound`.

    Each row of `labelled_pages` (`url`, `bad`) is one observation; rows with a null label or no host are
    ignored. If no rule matches, `rule` is null and the URL is blocked when its host's share of bad pages
    exceeds `max_bad_share` at the given `confidence`. A null URL, or one without `://`, has an empty
    host and path and is allowed. Rules are inlined into the query plan, so keep them to a short list of exceptions.
    """
    labelled_hosts = labelled_pages.select(extract_host("url").alias("host"), "bad")
    hosts_to_score = pages.select(
        extract_host("url").alias("host"), lit(None).cast("boolean").alias("bad")
    )
    reputation = host_reputation(
        labelled_hosts.union(hosts_to_score).filter("host != ''"), compound_suffixes
    )
    lower_bound = beta_lower_bound(
        col("alpha"), col("beta"), NormalDist().inv_cdf(confidence)
    )
    packed = pack_rows(pages, host=extract_host("url"), path=extract_path("url"))
    packed = balanced_join(
        packed, reputation.select("host", lower_bound.alias("bound")), ["host"], "left"
    )
    reputation_verdict = when(col("bound") > max_bad_share, "block").otherwise("allow")
    return unpack_rows(
        packed.withColumn(
            "fit", _longest_matching_rule(rules, col("host"), col("path"))
        ),
        host=col("host"),
        path=col("path"),
        rule=col("fit.name"),
        verdict=coalesce("fit.verdict", reputation_verdict),
        bad_share_bound=col("bound"),
    )
