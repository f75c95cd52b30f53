"""URL filtering in pure Spark SQL, applying explicit rules first and falling back to host reputation.

Reputation uses a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred on the rate of its
registered domain. The domain's prior is centred on its suffix's rate, and the suffix's on the global rate. The prior
strength at each level is estimated from the data, so hosts with few labelled pages shrink toward their domain's rate,
while hosts with many are scored mostly on their own labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import SettingsError
from millrace.llm.beta import with_beta_quantile
from millrace.llm.frames import unpack_input_columns, pack_input_columns
from millrace.operators.joins import lookup_join
from millrace.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(\d+(\.\d+){3}|\[.*\])\z"
# Common country-code second-level domains, such as co.uk or com.br.
_COUNTRY_SUFFIX_PATTERN = r"(?:ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}"
# DNS limit on the number of labels in a domain name.
_MAX_HOST_LABELS = 127
_LEVELS = ("root", "suffix", "domain", "site")

# Prior strength as a pseudo-count of pages: the bounds, and the fallback when it cannot be estimated.
_WEAKEST_PRIOR = 1.0
_STRONGEST_PRIOR = 1000.0
_DEFAULT_PRIOR = 10.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise SettingsError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    url: str = "url",
    label_col: str = "is_bad",
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    extra_suffixes: Sequence[str] = (),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to ``pages``.

    ``labels`` has one row per labelled page, with a ``url`` column and a boolean ``label_col`` that marks bad pages.
    ``bad_rate`` is the posterior mean for the page's host. ``bad_rate_bound`` is the lower credible bound, which the
    host's rate exceeds with probability ``confidence``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked only
    if the bound is strictly greater than ``max_bad_rate``. A list of rules is compiled into a single expression. For
    large blocklists, pass a DataFrame with the :class:`Rule` fields as columns to match by join; null paths are
    treated as empty. ``extra_suffixes`` lists additional public suffixes shared by unrelated sites, such as a blog host.

    URLs that are null or lack ``://`` get an empty host and path, have no reputation and are allowed. If there are no
    labels, every page is likewise allowed by default. Null labels are ignored. Duplicate rows are counted and
    classified individually.
    """
    if not 0 < confidence < 1:
        raise SettingsError("the confidence must lie between 0 and 1")
    parsed = pack_input_columns(
        pages, url=F.col(url), host=_host(F.col(url)), path=_url_part(F.col(url), 2)
    )
    parsed = parsed.withColumn("site", _normalize_host(F.col("host")))
    site_labels = labels.select(
        _normalize_host(_host(F.col(url))).alias("site"),
        F.col(label_col).cast("boolean").alias("is_bad"),
    )
    sites = _compute_site_reputations(
        site_labels.unionByName(parsed.select("site"), allowMissingColumns=True),
        extra_suffixes,
    )

    rate = F.col("bad_rate")
    concentration = F.col("evidence")
    with_bounds = with_beta_quantile(
        sites,
        "bad_rate_bound",
        rate * concentration,
        (1 - rate) * concentration,
        1 - confidence,
    )
    scored = lookup_join(
        parsed,
        materialize(with_bounds.select("site", "bad_rate", "bad_rate_bound")),
        ["site"],
        "left",
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    if isinstance(rules, DataFrame):
        with_rules = lookup_join(
            scored, _match_rules_by_join(parsed, rules), ["host", "path"], "left"
        )
    else:
        with_rules = scored.withColumn("fitting", _longest_matching_rule(rules))
    classified = with_rules.withColumns(
        {
            "rule": F.col("fitting.name"),
            "verdict": F.coalesce("fitting.verdict", reputation_verdict),
        }
    )
    return unpack_input_columns(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def _compute_site_reputations(
    labels: DataFrame, extra_suffixes: Sequence[str]
) -> DataFrame:
    """Compute each site's beta posterior as a mean (``bad_rate``) and a concentration (``evidence``, alpha + beta)."""
    n_bad, n_pages = F.col("bad"), F.col("pages")
    counts = [
        F.count("is_bad").cast("double").alias("pages"),
        F.count_if("is_bad").cast("double").alias("bad"),
    ]
    level = _with_domain_hierarchy(
        labels.groupBy("site").agg(*counts).where(F.col("site") != ""), extra_suffixes
    )

    # Bottom-up pass. A child's pages are correlated, so cap its effective sample size at about the prior strength.
    child_levels = []
    for depth in range(len(_LEVELS) - 1, 0, -1):
        level = materialize(level)
        parent_keys = _LEVELS[:depth]
        strength = _estimate_prior_strength(level, parent_keys)
        child_levels.append((level, parent_keys, strength))
        discount = (strength + 1) / (strength + F.greatest(n_pages, F.lit(1.0)))
        sums = [
            F.sum(n_pages * discount).alias("pages"),
            F.sum(n_bad * discount).alias("bad"),
        ]
        level = level.groupBy(*parent_keys).agg(*sums)

    # Top-down pass. Use each parent's posterior mean as the prior mean for its children.
    posteriors = level.withColumn("bad_rate", (n_bad + 1) / (n_pages + 2))
    for level, parent_keys, strength in reversed(child_levels):
        priors = posteriors.select(*parent_keys, F.col("bad_rate").alias("prior"))
        posteriors = lookup_join(level, priors, parent_keys).withColumns(
            {
                "bad_rate": (n_bad + strength * F.col("prior")) / (n_pages + strength),
                "evidence": n_pages + strength,
            }
        )
    return posteriors


def _estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the prior's alpha + beta by the method of moments, using the variance between and within siblings."""
    n_bad, n_pages = F.col("bad"), F.col("pages")
    parent_stats = (
        children.where(n_pages > 0)
        .groupBy(*parent_keys)
        .agg(
            (F.sum(n_bad * n_bad / n_pages) - F.sum(n_bad) ** 2 / F.sum(n_pages)).alias(
                "between"
            ),
            (F.count("*") - 1).alias("between_freedom"),
            F.sum(n_bad - n_bad * n_bad / n_pages).alias("within"),
            F.sum(n_pages - 1).alias("within_freedom"),
            (F.sum(n_pages) - F.sum(n_pages * n_pages) / F.sum(n_pages)).alias("size"),
        )
    )
    ms_between = F.try_divide(F.sum("between"), F.sum("between_freedom"))
    ms_within = F.try_divide(F.sum("within"), F.sum("within_freedom"))
    group_size = F.try_divide(F.sum("size"), F.sum("between_freedom"))
    correlation = parent_stats.agg(
        F.try_divide(ms_between - ms_within, ms_between + (group_size - 1) * ms_within)
    ).first()[0]
    if correlation is None:
        return _DEFAULT_PRIOR
    return max(_WEAKEST_PRIOR, 1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1)


def _with_domain_hierarchy(
    sites: DataFrame, extra_suffixes: Sequence[str]
) -> DataFrame:
    """Add the ``domain``, ``suffix`` and ``root`` columns.

    The leftmost regex match gives the longest suffix. An IP address is its own domain and has an empty suffix.
    """
    suffix_pattern = "|".join(
        [
            *(rf"\Q{name.lower()}\E" for name in extra_suffixes),
            _COUNTRY_SUFFIX_PATTERN,
            r"[^.]*",
        ]
    )
    pattern = rf"(?:\A|(?<=\.))(?:[^.]*\.)??({suffix_pattern})\z"
    site = F.col("site")
    is_ip_address = F.col("site").rlike(_IP_ADDRESS_PATTERN)
    return sites.withColumns(
        {
            "domain": F.when(is_ip_address, site).otherwise(
                F.regexp_extract(site, pattern, 0)
            ),
            "suffix": F.when(is_ip_address, "").otherwise(
                F.regexp_extract(site, pattern, 1)
            ),
            "root": F.lit(""),
        }
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _match_rules_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``host`` and ``path`` with its highest-precedence rule in the ``fitting`` column.

    The join keys are each suffix of the URL's host and its path truncated to each rule path length for that suffix.
    A URL therefore joins only to matching rules, no matter how many other rules its host has.
    """
    path = F.coalesce("path", F.lit(""))
    verdict = F.col("verdict")
    valid_verdict = F.when(verdict.isin(ALLOW, BLOCK), verdict).otherwise(
        F.raise_error(f"a verdict is {ALLOW} or {BLOCK}")
    )
    name = F.concat("host", path).alias("name")
    ranked_rule = F.struct(
        -F.length(name), verdict != BLOCK, name, valid_verdict.alias("verdict")
    ).alias("fitting")
    keyed_rules = materialize(
        rules.select(
            _lower_ascii(F.col("host")).alias("under"), path.alias("start"), ranked_rule
        )
    )
    lengths = keyed_rules.groupBy("under").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    best_rules = keyed_rules.groupBy("under", "start").agg(
        F.min("fitting").alias("fitting")
    )

    label_counts = F.sequence(
        F.lit(1),
        F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(_MAX_HOST_LABELS)),
    )
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    urls = pages.select("host", "path", F.explode(suffixes).alias("under"))
    prefixes = F.explode(F.transform("lengths", lambda length: F.left("path", length)))
    matches = lookup_join(
        lookup_join(urls, lengths, ["under"]).withColumn("start", prefixes),
        best_rules,
        ["under", "start"],
    )
    return materialize(
        matches.groupBy("host", "path").agg(F.min("fitting").alias("fitting"))
    )


def _url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _host(url: Column) -> Column:
    return _lower_ascii(_url_part(url, 1))


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host share one reputation."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
