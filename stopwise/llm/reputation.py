"""Empirical Bayes host reputation, using only built-in DataFrame functions.

Bad-page rates are estimated with hierarchical shrinkage: corpus, public suffix, registered domain, host.
Each level's beta prior is centred on its parent's posterior mean, with a strength estimated from the
variance between siblings. Hosts with few or no labelled pages therefore borrow evidence from related hosts.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    regexp_replace,
    sqrt,
    try_divide,
    when,
)

from stopwise.llm.tables import materialize_step
from stopwise.operators.joins import balanced_join

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = tuple(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.my com.sg
    com.tr github.io gov.uk net.au org.au org.uk""".split()
)

# Prior strength in pseudo-counts: at least that of a uniform prior, and capped so a host's own data can outweigh it.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 200.0


def _with_domain_and_suffix(
    hosts: DataFrame, compound_suffixes: Sequence[str]
) -> DataFrame:
    """Add `suffix` and `domain`, ignoring userinfo, port and trailing dot. For an IP address, both are the address."""
    hostname = regexp_replace("host", r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    by_depth = groupby(sorted(compound_suffixes, key=_depth, reverse=True), _depth)
    matched_depths = (
        when(_last_labels(hostname, lit(depth)).isin(*suffixes), depth)
        for depth, suffixes in by_depth
    )
    depth = coalesce(*matched_depths, lit(1))
    ip_address = when(hostname.rlike(r"^([0-9.]+|\[.*\])\z"), hostname)
    hierarchy = {
        "suffix": _last_labels(hostname, depth),
        "domain": _last_labels(hostname, depth + 1),
    }
    return hosts.withColumns(
        {level: coalesce(ip_address, value) for level, value in hierarchy.items()}
    )


def _depth(suffix: str) -> int:
    return suffix.count(".") + 1


def _last_labels(hostname: Column, count: Column) -> Column:
    return call_function("substring_index", hostname, lit("."), -count)


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate the prior strength (alpha + beta) from rows (`parent`, `bad`, `pages`) by the method of moments.

    Given an intraclass correlation r = 1 / (strength + 1), the chi-square statistic around the pooled rate
    has expectation (k - 1) + r * (N - sum(n^2) / N - (k - 1)) for k siblings with N pages in total.
    """
    sibling_stats = (
        groups.filter("pages > 0")
        .groupBy("parent")
        .agg(
            expr("count(*) - 1 AS freedom"),
            expr("sum(bad) / sum(pages) AS share"),
            expr("sum(pow(bad, 2) / pages) - pow(sum(bad), 2) / sum(pages) AS scatter"),
            expr("sum(pages) - sum(pow(pages, 2)) / sum(pages) AS reach"),
        )
        .filter("freedom > 0 AND share > 0 AND share < 1")
    )
    excess_chi_square = F.sum(expr("scatter / (share * (1 - share)) - freedom"))
    correlation = sibling_stats.agg(
        try_divide(excess_chi_square, F.sum(expr("reach - freedom")))
    ).first()[0]
    if correlation is None:
        return MIN_PRIOR_STRENGTH
    return max(
        MIN_PRIOR_STRENGTH, 1 / max(correlation, 1 / (MAX_PRIOR_STRENGTH + 1)) - 1
    )


def _aggregate_to_parents(groups: DataFrame, strength: float) -> DataFrame:
    """Roll counts up one level. A child's pages are correlated, so they count as at most `strength` + 1 samples."""
    discount = (strength + 1) / (col("pages") + strength)
    parent_keys = map(
        expr,
        [
            "parent AS name",
            "get(forebears, 0) AS parent",
            "slice(forebears, 2, 1) AS forebears",
        ],
    )
    return groups.groupBy(*parent_keys).agg(
        *(F.sum(col(name) * discount).alias(name) for name in ("bad", "pages"))
    )


def host_reputation(
    outcomes: DataFrame, compound_suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Return each host's labelled `pages` count, `bad` count and posterior `alpha` and `beta`.

    `outcomes` has columns `host` and `bad`. A null `bad` includes the host in the output without adding evidence.
    Rows are pre-aggregated by host before any shuffle. The corpus-level prior is uniform, so with no labels
    every posterior mean is 0.5.
    """
    counts = outcomes.groupBy("host").agg(
        count_if("bad").alias("bad"), F.count("bad").alias("pages")
    )
    hierarchy = _with_domain_and_suffix(counts, compound_suffixes)
    groups = hierarchy.selectExpr(
        "host AS name",
        "domain AS parent",
        "array(suffix, '') AS forebears",
        "bad",
        "pages",
    )
    levels = []
    for _ in ("host", "domain", "suffix"):
        groups = materialize_step(groups)
        levels.append((groups, _estimate_prior_strength(groups)))
        groups = _aggregate_to_parents(*levels[-1])
    posteriors = groups.selectExpr("name", "(bad + 1) / (pages + 2) AS mean")
    for groups, strength in reversed(levels):
        alpha = col("bad") + strength * col("prior")
        concentration = col("pages") + strength
        with_priors = balanced_join(
            groups, posteriors.selectExpr("name AS parent", "mean AS prior"), ["parent"]
        )
        posteriors = with_priors.withColumns(
            {
                "alpha": alpha,
                "beta": concentration - alpha,
                "mean": alpha / concentration,
            }
        )
    return materialize_step(
        posteriors.selectExpr("name AS host", "pages", "bad", "alpha", "beta")
    )


def beta_lower_bound(alpha: Column, beta: Column, z: float) -> Column:
    """Return the lower quantile of a beta distribution for z-score `z`, using Paulson's approximation (1942).

    The odds are a ratio of two gamma variables, whose cube roots are approximately normal. This holds even
    for the weak, skewed posterior of a host with no labelled pages.
    """
    bad_variance = 1 / (9 * alpha)
    good_variance = 1 / (9 * beta)
    bad_mean = 1 - bad_variance
    good_mean = 1 - good_variance
    bad_root = bad_mean**2 - z * z * bad_variance
    good_root = bad_mean * good_mean + z * sqrt(
        good_variance * bad_root + bad_variance * good_mean**2
    )
    bad_weight = alpha * bad_root**3
    good_weight = beta * greatest(good_root, lit(0.0)) ** 3
    return when(
        (bad_mean > 0) & (bad_root > 0), bad_weight / (bad_weight + good_weight)
    ).otherwise(0.0)
