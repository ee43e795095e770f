import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyweir.llm.urls import UrlRule, beta_quantile, host_reputation, classify_urls
from tests.helpers import create_df, collect_sorted_rows


def make_host_outcomes(spark, counts):
    """Build a DataFrame of labelled URLs from each host's (bad, good) page counts."""
    rows = [
        (f"http://{host}/", page < n_bad)
        for host, (n_bad, n_good) in counts.items()
        for page in range(n_bad + n_good)
    ]
    return create_df(spark, rows, "url string, bad boolean")


@pytest.mark.parametrize(
    ("alpha", "beta"), [(1, 1), (0.3, 9), (9, 0.3), (20, 50), (3e8, 7e8)]
)
def test_beta_quantiles_match_empirical_quantiles(alpha, beta):
    samples = np.random.default_rng(0).beta(alpha, beta, 400_000)
    for probability in (0.05, 0.5):
        [quantile] = beta_quantile(
            np.array([alpha], float), np.array([beta], float), probability
        )
        assert np.mean(samples < quantile) == pytest.approx(probability, abs=0.003)


def test_classifies_hosts_by_own_labels_with_domain_and_suffix_fallback(spark):
    counts = {f"{name}.spam.co.uk": (38, 2) for name in range(30)}
    counts |= {f"{name}.fine.co.uk": (1, 39) for name in range(30)}
    counts |= {
        "hacked.fine.co.uk": (30, 10),
        "unlucky.fine.co.uk": (1, 0),
        "reformed.spam.co.uk": (0, 12),
    }
    counts |= {f"{name}.junk": (19, 1) for name in "abcdef"} | {
        f"{name}.org": (1, 19) for name in "abcdef"
    }
    expected = {
        "new.fine.co.uk": "allow",
        "unlucky.fine.co.uk": "allow",
        "hacked.fine.co.uk": "block",
    }
    expected |= {
        "new.spam.co.uk:8080": "block",
        "reformed.spam.co.uk": "allow",
        "a.spam.co.uk": "allow",
    }
    expected |= {"a.junk": "block", "new.org": "allow", "10.0.0.1": "allow"}
    pages_df = create_df(
        spark,
        [(1, f"https://{host}/x") for host in expected],
        "page_id int, url string",
    )
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "bad", "rule"], lit(0))
    )
    rules = [UrlRule("allow", "a.spam.co.uk"), UrlRule("block", "a.spam.co.uk")]
    assert (
        dict(
            collect_sorted_rows(
                classify_urls(pages_df, make_host_outcomes(spark, counts), rules),
                "host",
                "verdict",
            )
        )
        == expected
    )


def test_shrinkage_reduces_error_and_lower_bounds_have_expected_coverage(spark):
    rng, true_rates = np.random.default_rng(0), {}
    for domain, mean in enumerate(rng.beta(2, 4, 40)):
        true_rates |= {
            f"h{host}.d{domain}.com": rng.beta(20 * mean, 20 * (1 - mean))
            for host in range(15)
        }
    outcomes_df = make_host_outcomes(
        spark,
        {
            host: rng.multinomial(rng.integers(1, 12), [p, 1 - p])
            for host, p in true_rates.items()
        },
    )
    hosts = host_reputation(outcomes_df, outcomes_df).collect()
    assert all(
        row.host.endswith(f".{row.domain}") and row.suffix == "com" for row in hosts
    )
    errors = np.array(
        [
            np.array([row.bad_share, row.n_bad / row.n_labelled]) - true_rates[row.host]
            for row in hosts
        ]
    )
    assert np.mean(errors[:, 0] ** 2) < 0.3 * np.mean(errors[:, 1] ** 2)
    assert (
        0.9 < np.mean([row.lower_bound <= true_rates[row.host] for row in hosts]) < 0.99
    )
