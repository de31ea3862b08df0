"""URL filtering by manually maintained rules, falling back to empirical-Bayes host reputation.

A host's share of good pages has a beta prior centred on the estimate for its registered domain. The
domain's prior is centred on its suffix's estimate, and the suffix's on the corpus-wide estimate.
Shrinkage at each level is estimated from the variance between its members. A host with few labels thus
inherits its domain's reputation, while the estimate for a host with many is dominated by its own data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchthrough.functions.skew import salted_join
from watchthrough.llm.quality import apply_quality_rules
from watchthrough.llm.text import ascii_lower, null_to_empty
from watchthrough.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
MULTI_LABEL_SUFFIXES = (
    *(
        "ac.jp",
        "ac.uk",
        "co.in",
        "co.jp",
        "co.kr",
        "co.nz",
        "co.uk",
        "co.za",
        "com.ar",
        "com.au",
    ),
    *(
        "com.br",
        "com.cn",
        "com.mx",
        "com.tr",
        "edu.au",
        "gov.uk",
        "net.au",
        "org.au",
        "org.uk",
    ),
)

# Prior strength as a pseudo-count of labelled pages. The default applies when there is too little data to estimate it.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1_000.0
DEFAULT_STRENGTH = 10.0

_LEVELS = ("corpus", "suffix", "domain", "host")
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or re.search("[A-Z]", self.host)
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
    spread_by: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``reputation`` and ``upper_bound`` for each ``url``.

    ``labelled_pages`` has a ``url`` and the outcome ``good``. The longest matching rule applies, and block
    rules win ties. If no rule matches, a page is blocked when the upper credible bound on its host's
    share of good pages is below ``min_good_share``, so uncertain cases are allowed.
    The join is salted by the ``spread_by`` column, ideally an id, to distribute skewed hosts across tasks.

    URLs that are null or lack ``://`` get an empty host and path and are scored together as one host. Null
    outcomes are ignored, and if there are no labels, only rules can block a page. Duplicate rows are each
    counted and returned, and empty input produces empty output. Input columns are preserved unless an
    output column has the same name.
    """
    output_cols = ("host", "path", "rule", "verdict", "reputation", "upper_bound")
    parsed = pages.drop(*output_cols).select(
        F.struct("*").alias("given"),
        _extract_host().alias("host"),
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, 2).alias("path"),
    )
    outcomes = labelled_pages.select(
        _extract_host().alias("host"), F.col("good").cast("boolean")
    )
    hosts = compute_host_reputation(
        outcomes.unionByName(parsed.select("host"), True), confidence, public_suffixes
    )

    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    reputation_verdict = F.when(F.col("upper_bound") < min_good_share, BLOCK).otherwise(
        ALLOW
    )
    return (
        salted_join(
            parsed,
            materialize(hosts, "reputation"),
            "host",
            f"given.{spread_by}",
            size="rows",
        )
        .withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], reputation_verdict),
            }
        )
        .select("given.*", *output_cols)
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Aggregate (``host``, ``good``) rows into per-host ``rows``, posterior mean ``reputation`` and ``upper_bound``.

    The bound is the normal approximation of the beta posterior's ``confidence`` quantile.
    """
    counts = outcomes.groupBy("host").agg(
        F.count("*").alias("rows"),
        F.count("good").alias("trials"),
        F.count_if("good").alias("successes"),
    )
    hosts = materialize(
        counts.withColumns(_extract_domain_and_suffix(F.col("host"), public_suffixes)),
        "hosts",
    )
    totals = [F.sum(name).alias(name) for name in ("trials", "successes")]
    estimates = hosts.groupBy("corpus").agg(
        ((F.sum("successes") + 1) / (F.sum("trials") + 2)).alias("reputation")
    )
    for parent, level in zip(_LEVELS, _LEVELS[1:]):
        level_counts = (
            hosts if level == "host" else hosts.groupBy(parent, level).agg(*totals)
        )
        prior_strength = _estimate_prior_strength(level_counts, parent)
        priors = materialize(
            estimates.select(parent, F.col("reputation").alias("prior")), "priors"
        )
        posterior_strength = F.col("trials") + prior_strength
        estimates = salted_join(level_counts, priors, parent, level).withColumn(
            "reputation",
            (F.col("successes") + prior_strength * F.col("prior")) / posterior_strength,
        )
    stddev = F.sqrt(
        F.col("reputation") * (1 - F.col("reputation")) / (posterior_strength + 1)
    )
    upper_bound = F.least(
        F.col("reputation") + NormalDist().inv_cdf(confidence) * stddev, F.lit(1.0)
    )
    return estimates.select(
        "host", "rows", "reputation", upper_bound.alias("upper_bound")
    )


def label_by_quality(pages: DataFrame) -> DataFrame:
    """Label a page as ``good`` if the text of its ``html`` passes the quality rules.

    Use this when no reviewed labels are available. Pages with null ``html`` are dropped.
    """
    markup = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^<>]*+>)|&#?\w{1,10};"
    texts = pages.filter(F.col("html").isNotNull()).select(
        "url", F.regexp_replace("html", markup, " ").alias("text")
    )
    return apply_quality_rules(texts).select("url", F.col("kept").alias("good"))


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
    ):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(rule.fits(host, path), rule_struct)
    return matched_rule


def _extract_host() -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty("url"), _URL_PATTERN, 1))


def _extract_domain_and_suffix(
    host: Column, public_suffixes: Sequence[str]
) -> dict[str, Column]:
    """Extract the registered domain and suffix, ignoring userinfo, port and trailing dot. An IP is its own domain."""
    hostname = F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", "")
    lengths = sorted(
        {suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True
    )
    matches = [
        F.when(F.substring_index(hostname, ".", -length).isin(*public_suffixes), length)
        for length in lengths
    ]
    n_suffix_labels = F.coalesce(*matches, F.lit(1))
    is_ip = hostname.rlike(r"^(\[.*|[\d.]*)$")

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    return {
        "corpus": F.lit(0),
        "suffix": F.when(is_ip, "").otherwise(get_last_labels(n_suffix_labels)),
        "domain": F.when(is_ip, hostname).otherwise(
            F.concat(F.lit("."), get_last_labels(n_suffix_labels + 1))
        ),
    }


def _estimate_prior_strength(level_counts: DataFrame, parent: str) -> float:
    """Estimate the beta prior's alpha + beta from the ANOVA estimate of the intraclass correlation."""
    trials = F.col("trials").cast("double")
    successes = F.col("successes").cast("double")
    counts_by_parent = level_counts.filter("trials > 0").groupBy(parent)
    anova_terms = counts_by_parent.agg(
        (F.count("*") - 1).alias("between_freedom"),
        F.sum(trials - 1).alias("within_freedom"),
        (F.sum(successes**2 / trials) - F.sum(successes) ** 2 / F.sum(trials)).alias(
            "between"
        ),
        F.sum(successes - successes**2 / trials).alias("within"),
        (F.sum(trials) - F.sum(trials**2) / F.sum(trials)).alias("size"),
    ).drop(parent)
    sums = anova_terms.agg(
        *(F.sum(name).alias(name) for name in anova_terms.columns)
    ).first()
    if not sums.between_freedom or not sums.within_freedom:
        return DEFAULT_STRENGTH
    ms_between = sums.between / sums.between_freedom
    ms_within = sums.within / sums.within_freedom
    if ms_between <= ms_within:
        return MAX_STRENGTH
    return min(
        MAX_STRENGTH,
        max(
            MIN_STRENGTH,
            sums.size / sums.between_freedom * ms_within / (ms_between - ms_within),
        ),
    )
