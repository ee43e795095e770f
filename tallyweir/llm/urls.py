"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

Reputation is the bad-page rate, estimated by empirical Bayes. A public suffix is shrunk towards the
whole crawl, a registered domain towards its suffix and a host towards its domain, each through a beta
prior whose strength is estimated from the variance between siblings. A host is blocked only if the lower
credible bound of its rate exceeds the threshold, so a few bad pages are not enough to block it. An unseen
host inherits the reputation of its domain.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable, lookup_join
from tallyweir.session import materialize, ship_package

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)
# Minimum and maximum prior strength in page pseudo-counts, and the default when no siblings can be compared.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0
_QUADRATURE_NODES = np.linspace(-4, 4, 257)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule matching a host and its subdomains when the URL path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationSettings:
    """A host is blocked if its bad-page rate exceeds `tolerated_share` with probability `confidence`."""

    tolerated_share: float = 0.3
    confidence: float = 0.95
    suffixes: Sequence[str] = PUBLIC_SUFFIXES


def split_url(url: Column) -> list[Column]:
    """Extract `host` (from the first :// up to / ? or #, ASCII-lowercased) and `path`. Both are empty without ://."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [
        translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, and the host's bad_share and lower_bound for each row of `pages`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is null and the
    verdict is based on `host_reputation`. Null or malformed URLs map to the empty host, which is scored like
    any other. Long URLs are not truncated, null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    hosts_df = host_reputation(pages, outcomes, settings).select(
        "host", "bad_share", "lower_bound"
    )
    scored_df = LookupTable(hosts_df, ["host"], stored=True).join(
        pages.select("page_id", *split_url(col("url")))
    )

    def apply_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    reputation_verdict = when(
        col("lower_bound") > settings.tolerated_share, "block"
    ).otherwise("allow")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    decision = coalesce(
        *map(apply_rule, sorted_rules), array(lit(None), reputation_verdict)
    )
    return scored_df.select(
        "page_id",
        "host",
        "path",
        decision[0].alias("rule"),
        decision[1].alias("verdict"),
        "bad_share",
        "lower_bound",
    )


@stored
def host_reputation(
    pages: DataFrame,
    outcomes: DataFrame,
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Score each host in the `url` columns of `pages` and `outcomes`, using the nullable `bad` label in `outcomes`.

    Returns host, domain, suffix, n_labelled, n_bad, and the posterior's bad_share and lower_bound. Without any
    labels every host has the same flat prior.
    """
    ship_package(pages.sparkSession)
    labelled_df = outcomes.select("url", col("bad").cast("boolean"))
    urls_df = labelled_df.unionByName(pages.select("url"), allowMissingColumns=True)
    counts_df = urls_df.groupBy(split_url(col("url"))[0]).agg(
        count("bad").alias("n"), count_if("bad").alias("bad")
    )
    hosts_df = materialize(
        counts_df.select(
            "*", *_extract_domain_and_suffix(col("host"), settings.suffixes)
        )
    )

    # Bottom-up pass: roll up each node's counts, discounted so that no single child dominates its parent.
    levels = []
    nodes_df = hosts_df.withColumn("crawl", lit(0))
    hierarchy = ["crawl", "suffix", "domain", "host"]
    for depth in (3, 2, 1):
        strength = _estimate_prior_strength(nodes_df, hierarchy[:depth])
        nodes_df = nodes_df.withColumn(
            "discount", (strength + 1) / (strength + greatest("n", lit(1)))
        )
        levels.append((nodes_df, hierarchy[:depth], strength))
        weighted_counts = [
            F.sum(col(name) * col("discount")).alias(name) for name in ("n", "bad")
        ]
        nodes_df = materialize(
            nodes_df.groupBy(*hierarchy[:depth]).agg(*weighted_counts)
        )

    # Top-down pass: a node's prior is its parent's posterior, excluding the node's own counts.
    posterior_df = nodes_df.select(
        "crawl", (col("bad") + 1).alias("alpha"), (col("n") + 2).alias("weight")
    )
    for nodes_df, parent_keys, strength in reversed(levels):
        remaining_weight = col("weight") - col("n") * col("discount")
        prior_mean = (
            (col("alpha") - col("bad") * col("discount")) / remaining_weight
        ).cast("double")
        prior_weight = remaining_weight * strength / (remaining_weight + strength + 1)
        posterior_df = lookup_join(
            nodes_df, posterior_df.select(*parent_keys, "alpha", "weight"), parent_keys
        ).withColumns(
            {
                "alpha": prior_weight * prior_mean + col("bad"),
                "weight": prior_weight + col("n"),
            }
        )

    @arrow_udf("double")
    def lower_bound(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(
            beta_quantile(alpha.to_numpy(), beta.to_numpy(), 1 - settings.confidence)
        )

    return posterior_df.select(
        "host",
        "domain",
        "suffix",
        col("n").alias("n_labelled"),
        col("bad").alias("n_bad"),
        (col("alpha") / col("weight")).alias("bad_share"),
        lower_bound("alpha", col("weight") - col("alpha")).alias("lower_bound"),
    )


def _extract_domain_and_suffix(host: Column, suffixes: Sequence[str]) -> list[Column]:
    """Extract a host's registered `domain` and public `suffix`. An IP address is its own domain, with no suffix."""
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    depths = sorted({suffix.count(".") + 1 for suffix in suffixes}, reverse=True)
    matched_depths = (
        when(substring_index(hostname, ".", -depth).isin(*suffixes), depth)
        for depth in depths
    )
    depth = coalesce(*matched_depths, lit(1))
    is_ip_address = hostname.rlike(r"^(\[.*|[0-9.]+)\z")
    domain, suffix = (
        call_function("substring_index", hostname, lit("."), -depth - extra_labels)
        for extra_labels in (1, 0)
    )
    return [
        when(is_ip_address, hostname).otherwise(domain).alias("domain"),
        when(is_ip_address, "").otherwise(suffix).alias("suffix"),
    ]


def _estimate_prior_strength(nodes_df: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial prior strength, in page pseudo-counts, by the method of moments.

    The overdispersion of siblings around their pooled rate estimates the intraclass correlation
    between pages of one child, which is 1 / (strength + 1).
    """
    n = col("n").cast("double")
    bad = col("bad").cast("double")
    pooled_rate = F.sum(bad) / F.sum(n)
    degrees_of_freedom = count("*") - 1
    variance = (
        pooled_rate * (1 - pooled_rate) * F.sum(n) / greatest(F.sum(n) - 1, lit(1))
    )
    moments_df = (
        nodes_df.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            (
                F.sum(bad * bad / n)
                - F.sum(bad) * pooled_rate
                - variance * degrees_of_freedom
            ).alias("excess"),
            (
                variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - degrees_of_freedom)
            ).alias("room"),
        )
    )
    excess_variance, max_excess_variance = moments_df.agg(
        F.sum("excess"), F.sum("room")
    ).first()
    if max_excess_variance is None or max_excess_variance < 1e-6:
        return _UNKNOWN_STRENGTH
    return max(
        1 / max(excess_variance / max_excess_variance, 1 / (_STRONGEST + 1)) - 1,
        _WEAKEST,
    )


def beta_quantile(
    alpha: np.ndarray, beta: np.ndarray, probability: float
) -> np.ndarray:
    """Approximate beta quantiles to about three decimals by integrating over log odds, where the density is smooth."""
    alpha = alpha.clip(1e-9)[:, None]
    beta = beta.clip(1e-9)[:, None]
    # Each tail decays at a rate set by one parameter, and the grid extends far enough to cover both.
    bulk_scale = np.sqrt(1 / (alpha + 1) + 1 / (beta + 1))
    tail_scale = np.where(_QUADRATURE_NODES < 0, 1 / alpha, 1 / beta)
    log_odds = np.log(alpha / beta) + bulk_scale * np.sinh(
        _QUADRATURE_NODES / 4 * np.arcsinh(10 + 20 * tail_scale / bulk_scale)
    )
    midpoints = (log_odds[:, 1:] + log_odds[:, :-1]) / 2
    log_density = alpha * midpoints - (alpha + beta) * np.logaddexp(0, midpoints)
    masses = np.exp(log_density - log_density.max(axis=1, keepdims=True)) * np.diff(
        log_odds
    )
    excess_mass = masses.cumsum(axis=1) - probability * masses.sum(
        axis=1, keepdims=True
    )
    bin_index = np.arange(len(masses)), (excess_mass >= 0).argmax(axis=1)
    return np.exp(
        -np.logaddexp(
            0,
            excess_mass[bin_index] / masses[bin_index] * np.diff(log_odds)[bin_index]
            - log_odds[:, 1:][bin_index],
        )
    )
