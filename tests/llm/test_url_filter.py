"""Tests for URL filtering. All hosts and page outcomes are synthetic."""

from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from millrace.errors import SettingsError
from millrace.llm import plans
from millrace.llm.page_outcomes import label_page_quality
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.corpus import (
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.builders import make_df, physical_plan


def make_pages_df(urls):
    return make_df("page_id long, url string", enumerate(urls))


def make_host_outcomes(host_counts: dict[str, tuple[int, int]]):
    """Build a page outcomes DataFrame from a mapping of host to (bad pages, total pages)."""
    rows = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    return make_df(
        "url string, is_bad boolean",
        [*rows, (None, True), ("http://unlabelled.test/", None)],
    )


def reference_posteriors(
    host_counts: dict[str, tuple[int, int]],
) -> dict[str, tuple[float, float]]:
    """Compute each host's beta posterior parameters, one domain level at a time. Hosts must have three labels."""
    level, levels = {
        tuple(host.split(".")[::-1]): counts for host, counts in host_counts.items()
    }, []
    while () not in level:
        by_parent = defaultdict(list)
        for name, counts in level.items():
            by_parent[name[:-1]].append(counts)
        between = within = size = 0
        for bad, total in (np.array(children).T for children in by_parent.values()):
            between += np.sum(total * (bad / total - bad.sum() / total.sum()) ** 2) / (
                len(level) - len(by_parent)
            )
            within += np.sum(bad * (1 - bad / total)) / sum(
                count - 1 for _, count in level.values()
            )
            size += (total.sum() - np.sum(total**2) / total.sum()) / (
                len(level) - len(by_parent)
            )
        strength = np.clip(size * within / max(between - within, 1e-12), 1, 1000)
        levels.append((level, strength))
        level = {
            parent: sum(
                np.array(counts) * (strength + 1) / (strength + max(counts[1], 1))
                for counts in children
            )
            for parent, children in by_parent.items()
        }
    posteriors = {(): (level[()][0] + 1, level[()][1] - level[()][0] + 1)}
    for level, strength in reversed(levels):
        for name, (bad, total) in level.items():
            prior = posteriors[name[:-1]][0] / sum(posteriors[name[:-1]])
            posteriors[name] = bad + strength * prior, total - bad + strength * (
                1 - prior
            )
    return {host: posteriors[tuple(host.split(".")[::-1])] for host in host_counts}


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, as_table):
    rules = [
        Rule(BLOCK, "net", "/"),
        Rule(ALLOW, "example.net", "/en/"),
        Rule(ALLOW, "a.test"),
        Rule(BLOCK, "A.test"),
    ]
    long_path = "/en/" + "x" * 500_000
    cases = {
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, ALLOW),
        "http://internet/a\nb://c": ("internet", "/a\nb://c", None, ALLOW),
        "://É.a.test#x": ("É.a.test", "", "A.test", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    if as_table:
        non_matching_rules = [
            (BLOCK, host, f"/x{n}")
            for n in range(5000)
            for host in ("example.net", f"h{n}.test")
        ]
        rules = make_df(
            "verdict string, host string, path string",
            [*map(astuple, rules * 2), *non_matching_rules],
        )
    result_df = classify_urls(
        with_conflicting_columns(make_pages_df(cases)),
        with_conflicting_columns(make_host_outcomes({})),
        rules,
    )
    assert collect_sorted_by_id(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
    assert preserves_input_columns(result_df, "host") and "Python" not in physical_plan(
        result_df
    )


def test_classifies_hosts_by_own_pages_with_parent_domain_fallback(spark, tiny_limits):
    host_counts = {
        f"h{n}.site{d}.test": (n % 2, 20) for d in range(6) for n in range(4)
    }
    host_counts |= {
        f"h{n}.{domain}": (19, 20)
        for domain in ("farm.test", "farm.co.zz", "farm.blogs.test")
        for n in range(5)
    }
    host_counts |= {
        "huge.site0.test": (950, 1000),
        "once.site1.test": (1, 1),
        "honest.farm.test": (0, 60),
    }
    host_counts |= {
        f"{name}.{suffix}": (0, 30)
        for name in "abcd"
        for suffix in ("co.zz", "blogs.test")
    }
    verdicts = {
        "h0.farm.test": BLOCK,
        "user@H0.farm.test.:8080": BLOCK,
        "new.farm.co.zz": BLOCK,
        "huge.site0.test": BLOCK,
        "new.site0.test": ALLOW,
        "once.site1.test": ALLOW,
        "honest.farm.test": ALLOW,
        "other.co.zz": ALLOW,
        "other.blogs.test": ALLOW,
        "192.0.2.1": ALLOW,
    }
    pages_df = make_pages_df(f"https://{host}/" for host in verdicts)
    # Evidence from sibling hosts alone blocks an unseen host at 75% confidence, but not at 95%.
    for confidence, expected in [
        (0.75, verdicts),
        (0.95, verdicts | {"new.farm.co.zz": ALLOW}),
    ]:
        settings = {"confidence": confidence, "extra_suffixes": ["blogs.test"]}
        result_df = classify_urls(
            pages_df.union(pages_df), make_host_outcomes(host_counts), **settings
        )
        assert collect_sorted_by_id(result_df, "verdict") == [
            verdict for verdict in expected.values() for _ in range(2)
        ]


def test_rates_bounds_and_verdicts_match_reference_posterior(spark):
    rng, host_counts = np.random.default_rng(2), {}
    for suffix, suffix_rate in {"test": 0.1, "example": 0.5, "invalid": 0.85}.items():
        for domain, domain_rate in enumerate(
            rng.beta(8 * suffix_rate, 8 * (1 - suffix_rate), 6)
        ):
            for host, pages in enumerate(rng.integers(1, 40, 5).tolist()):
                rate = rng.beta(12 * domain_rate, 12 * (1 - domain_rate))
                host_counts[f"h{host}.d{domain}.{suffix}"] = (
                    int(rng.binomial(pages, rate)),
                    pages,
                )
    pages = make_pages_df(f"http://{host}/" for host in host_counts)
    outcomes_df = make_host_outcomes(host_counts)
    results = collect_sorted_by_id(
        classify_urls(pages, outcomes_df), "bad_rate", "bad_rate_bound", "verdict"
    )
    for (rate, bound, verdict), (a, b) in zip(
        results, reference_posteriors(host_counts).values(), strict=True
    ):
        assert rate == pytest.approx(a / (a + b))
        assert bound == pytest.approx(
            np.quantile(rng.beta(a, b, 200_000), 0.05), abs=0.004
        )
        assert verdict == (BLOCK if bound > 0.5 else ALLOW)
    assert {verdict for *_, verdict in results} == {ALLOW, BLOCK}


def test_allows_host_when_bound_equals_threshold(spark):
    pages_df = make_pages_df(["http://a.test/"])
    outcomes_df = make_host_outcomes({"a.test": (18, 20)})
    blocked = classify_urls(pages_df, outcomes_df).first()
    assert blocked.verdict == BLOCK
    assert (
        classify_urls(pages_df, outcomes_df, max_bad_rate=blocked.bad_rate_bound)
        .first()
        .verdict
        == ALLOW
    )


def test_labels_pages_by_visible_text(spark):
    hidden = "<script>a = '</p>' !! ## $$ %% **</script><style>*{}</style><!-- || ~~ --><a href='/#=+!'>&#42;&amp;</a>"
    labels = {
        f"{hidden}<p>{generate_prose(0, 20)}</p>": False,
        f"{generate_prose(0, 19)}<script>{generate_prose(0, 50)}": True,
        f"{generate_prose(0, 20)}####": False,
        f"{generate_prose(0, 20)}#####": True,
        "<" * 200_000 + generate_prose(0, 100_000): False,
        "": True,
        None: None,
    }
    pages_df = make_df(
        "url string, html string", [(str(n), html) for n, html in enumerate(labels)]
    )
    assert collect_sorted_by_id(
        label_page_quality(with_conflicting_columns(pages_df)), "is_bad"
    ) == list(labels.values())


def test_classifies_hosts_by_page_content_not_hostname(spark, tmp_path):
    clean = generate_prose(0, 40)
    spam = "$$$ ".join(generate_prose(0, 40).split())
    sites = {
        "casino-spam.test": clean,
        "library.test": clean,
        "casino-spam.example": spam,
        "library.example": spam,
    }
    rows = [
        (f"http://{host}/{n}", f"<p>{text}</p>&copy; {host}")
        for host, text in sites.items()
        for n in range(12)
    ]
    pages_df = make_df(
        "page_id long, url string, html string",
        [(n, *row) for n, row in enumerate(rows)],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    result_df = plans.url_verdicts(spark, str(tmp_path))
    assert collect_sorted_by_id(result_df, "verdict") == [ALLOW] * 24 + [
        BLOCK
    ] * 24 and "Python" not in physical_plan(result_df)


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 4, 30), 10)
    rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    bad_counts = rng.binomial(5, rates)
    hosts = [f"h{n}.d{n // 10}.test" for n in range(len(rates))]
    outcomes_df = make_host_outcomes(
        {
            host: (count, 5)
            for host, count in zip(hosts, bad_counts.tolist(), strict=True)
        }
    )
    result_df = classify_urls(
        make_pages_df(f"http://{host}/" for host in hosts), outcomes_df
    )
    estimates, bounds = np.array(
        collect_sorted_by_id(result_df, "bad_rate", "bad_rate_bound")
    ).T
    assert np.mean((estimates - rates) ** 2) < 0.35 * np.mean(
        (bad_counts / 5 - rates) ** 2
    )
    assert np.mean(bounds <= rates) > 0.8


def test_lower_bound_is_calibrated_for_hosts_with_few_pages(spark):
    rng = np.random.default_rng(1)
    rates = rng.beta(1.2, 0.3, 3000)
    hosts = [f"h{n}.shared.test" for n in range(len(rates))]
    outcomes_df = make_host_outcomes(
        {
            host: (int(rng.binomial(3, rate)), 3)
            for host, rate in zip(hosts, rates, strict=True)
        }
    )
    result_df = classify_urls(
        make_pages_df([*(f"http://{host}/" for host in hosts), None]),
        outcomes_df,
        confidence=0.95,
    )
    *bounds, null_url_bound = collect_sorted_by_id(result_df, "bad_rate_bound")
    assert (
        np.mean(bounds > rates) == pytest.approx(0.05, abs=0.012)
        and null_url_bound is None
    )
    with pytest.raises(SettingsError, match="confidence"):
        classify_urls(make_pages_df([]), outcomes_df, confidence=1)


def test_handles_empty_input_and_rejects_invalid_rules(spark):
    assert (
        classify_urls(make_pages_df([]), make_host_outcomes({}).limit(0)).collect()
        == []
    )
    with pytest.raises(SettingsError, match="verdict"):
        Rule("maybe", "test")
