"""Filter URLs using explicit rules and host reputation estimated from labelled pages.

Each host's bad-page rate has a beta prior centered on its registered domain's rate. Each domain's
prior is centered on its public suffix's rate, and each suffix's on the global rate. Prior strengths
are estimated from the variance between siblings. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from aislepulse.llm.frames import ascii_lower, deduplicate_by_id, salted_join
from aislepulse.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Any other host's suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "github.io",
    "gov.uk",
    "org.uk",
)

# Intraclass correlation of pages in a group: bounds on the estimate, and the default without data.
_CORRELATION_RANGE = (0.001, 0.5)
_DEFAULT_CORRELATION = 0.1

_LEVELS = ("site", "domain", "suffix", "root")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block the `url` of each `page_id`, given `bad` labels for some pages in `outcomes`.

    The longest matching `rule` sets the `verdict`, with ties broken by list order. If none matches,
    a page is blocked when `bad_rate_bound`, the lower posterior bound on its host's `bad_rate`,
    exceeds `max_bad_rate`. A host without labels inherits its domain's rate.

    Null, empty or schemeless URLs have an empty `host` and `path`, no reputation, and are allowed.
    There is no URL length limit. Rows without an id are dropped and the rest are deduplicated by
    id. A page is bad if any of its outcomes is bad. Null outcomes and other columns are ignored.
    Empty input produces no rows.
    """
    labels = outcomes.groupBy("page_id").agg(
        F.max(col("bad").cast("boolean")).alias("bad")
    )
    parsed_pages = materialize(
        split_urls(pages)
        .withColumn("site", _normalize_host(col("host")))
        .join(labels, "page_id", "left")
    )
    reputations = materialize(
        compute_site_reputations(parsed_pages, confidence, suffixes)
    )
    scored_pages = salted_join(parsed_pages, reputations, "site", "pages", "page_id")
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored_pages.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "domain",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


def split_urls(pages: DataFrame) -> DataFrame:
    """Parse the `url` of each `page_id` into an ASCII-lowercased `host` and a `path`."""

    def extract_group(index: int) -> Column:
        return coalesce(regexp_extract("url", r"://([^/?#]*)([^?#]*)", index), lit(""))

    pages = deduplicate_by_id(pages.select("page_id", "url"), "page_id", "url")
    return pages.select(
        "page_id",
        ascii_lower(extract_group(1)).alias("host"),
        extract_group(2).alias("path"),
    )


def compute_site_reputations(
    pages: DataFrame, confidence: float, suffixes: Sequence[str]
) -> DataFrame:
    """Compute the posterior bad-page rate for each `site` from the nullable `bad` label."""
    label = when(col("site") != "", col("bad"))
    site_counts = pages.groupBy("site").agg(
        F.count("*").alias("members"),
        F.count(label).alias("trials"),
        count_if(label).alias("failures"),
    )
    level_counts = [
        materialize(
            site_counts.withColumns(_extract_domain_and_suffix(col("site"), suffixes))
        )
    ]
    prior_strengths = []
    for depth in range(1, len(_LEVELS)):
        correlation = _estimate_correlation(level_counts[-1], _LEVELS[depth])
        prior_strengths.append(1 / correlation - 1)
        level_counts.append(
            materialize(_pool_evidence(level_counts[-1], _LEVELS[depth:], correlation))
        )

    trials = col("trials")
    failures = col("failures")
    rate = col("bad_rate")
    estimates = level_counts.pop().withColumn(
        "bad_rate", (failures + 0.5) / (trials + 1)
    )
    for parent_key in reversed(_LEVELS[1:]):
        priors = estimates.select(
            parent_key, col("members").alias("siblings"), rate.alias("prior")
        )
        child_key = _LEVELS[len(level_counts) - 1]
        prior_strength = prior_strengths.pop()
        children = salted_join(
            level_counts.pop(), materialize(priors), parent_key, "siblings", child_key
        )
        posterior = (failures + prior_strength * col("prior")) / (
            trials + prior_strength
        )
        estimates = children.withColumn("bad_rate", posterior)

    # Normal approximation of the beta posterior's quantile, using its mean and variance.
    stddev = sqrt(rate * (1 - rate) / (trials + prior_strength + 1))
    lower_bound = greatest(rate - NormalDist().inv_cdf(confidence) * stddev, lit(0.0))
    has_host = col("site") != ""
    return estimates.select(
        "site",
        "domain",
        col("members").alias("pages"),
        trials.alias("labelled_pages"),
        when(has_host, rate).alias("bad_rate"),
        when(has_host, lower_bound).alias("bad_rate_bound"),
    )


def _normalize_host(host: Column) -> Column:
    """Strip the credentials, port and trailing dot, which do not affect site identity."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _extract_domain_and_suffix(
    site: Column, suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix. An IP address is a domain with no suffix."""
    n_suffix_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = substring_index(site, ".", -count).isin(*suffixes)
        n_suffix_labels = when(is_known_suffix, count).otherwise(n_suffix_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", site, lit("."), -count)

    is_ip_address = site.rlike(r"^(\d+(\.\d+){3}|\[.*\])\z")
    return {
        "domain": when(is_ip_address, site).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels)),
        "root": lit(""),
    }


def _estimate_correlation(children: DataFrame, parent_key: str) -> float:
    """Estimate the beta-binomial correlation by the method of moments, pooled over all parents.

    This is the fraction of the variance between sibling rates not explained by sampling noise
    (Kleinman, "Proportions with Extraneous Variance", 1973).
    """
    trials = col("trials")
    failures = col("failures")
    total_trials = F.sum(trials)
    dof = F.count("*") - 1
    rate = F.sum(failures) / total_trials
    variance = rate * (1 - rate)
    sum_of_squares = F.sum(failures**2 / trials) - total_trials * rate**2
    by_parent = children.where(trials > 0).groupBy(parent_key)
    moments = by_parent.agg(
        (sum_of_squares - variance * dof).alias("excess"),
        (variance * (total_trials - F.sum(trials**2) / total_trials - dof)).alias(
            "scale"
        ),
    )
    excess, scale = moments.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-6:
        return _DEFAULT_CORRELATION
    lower_bound, upper_bound = _CORRELATION_RANGE
    return min(max(excess / scale, lower_bound), upper_bound)


def _pool_evidence(
    children: DataFrame, keys: Sequence[str], correlation: float
) -> DataFrame:
    """Aggregate child counts per parent.

    Pages within a child are correlated, so counts are divided by the design effect, which caps the
    weight of very large children.
    """
    design_effect = 1 + (col("trials") - 1) * correlation
    return children.groupBy(*keys).agg(
        F.count("*").alias("members"),
        F.sum(col("trials") / design_effect).alias("trials"),
        F.sum(col("failures") / design_effect).alias("failures"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
