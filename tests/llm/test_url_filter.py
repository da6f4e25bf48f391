from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from filmlake.llm import queries, url_filter
from filmlake.llm.url_filter import is_thin, classify_urls
from tests.llm.support import uses_python_udf, read_table_rows, with_conflicting_columns
from tests.support import collect_sorted_tuples, values, write_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://NET/",
    "http://net",
    "http://magnet/x",
    "http://ÄB.Example.NET/en/?a=/b#c",
    "http://example.net/EN/",
    "http://badexample.net/en/1",
    "http://example.net:80/en/",
    "x?y=http://a.org/fr/\n/z://b.net/",
    "http://a.org#/fr/",
    "http://deep.org" + "/a" * 5000,
]


def reference_rule_match(url: str | None) -> tuple:
    after_scheme = url.partition("://")[2] if url else ""
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    host_rules = [
        rule
        for rule in queries.URL_RULES
        if host == rule.host or host.endswith("." + rule.host)
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.name), default=None),
    )


def reference_templates(
    pages: list[tuple[int, list[str], bool | None]], prefix: str = ""
) -> dict[int, str]:
    """Map page IDs to URL templates by recursing in memory over one host's (id, segments, label) tuples."""
    children = defaultdict(list)
    rate_bins = defaultdict(list)
    for page_id, segments, label in pages:
        children[segments[0].replace("*", "\\*") if segments else None].append(
            (page_id, segments[1:], label)
        )
    templates = {page[0]: prefix for page in children.pop(None, [])}

    def get_labels(*names: str) -> list[bool]:
        return [
            label for name in names for *_, label in children[name] if label is not None
        ]

    for name in children:
        if len(get_labels(name)) >= 5:
            rate_bins[20 * sum(get_labels(name)) // len(get_labels(name))].append(name)
    groups = []
    for _, names in sorted(rate_bins.items()):
        current = get_labels(*names)
        previous = get_labels(*groups[-1]) if groups else []
        pooled_rate = sum(current + previous) / len(current + previous)
        std_error = (
            groups
            and (
                pooled_rate * (1 - pooled_rate) * (1 / len(current) + 1 / len(previous))
            )
            ** 0.5
        )
        is_similar = (
            groups
            and abs(sum(current) / len(current) - sum(previous) / len(previous))
            <= 1.96 * std_error
        )
        groups.append(groups.pop() + names if is_similar else names)
    group_keys = [
        max((len(get_labels(name)), sum(get_labels(name)), name) for name in group)[2]
        for group in groups
    ]
    generalized = {
        name: f"~{key}"
        for group, key in zip(groups, group_keys)
        for name in group
        if len(group) > 1
    }
    if (
        len(rare_segments := [name for name in children if len(children[name]) < 3])
        >= 8
    ):
        generalized |= dict.fromkeys(rare_segments, "*")
    merged = defaultdict(list)
    for name, child_pages in children.items():
        merged[generalized.get(name, name)] += child_pages
    for name, child_pages in merged.items():
        templates |= reference_templates(child_pages, f"{prefix}/{name}")
    return templates


def test_templates_and_purities_match_reference(spark):
    rng = random.Random(2)
    bad_rates = {"news": 0.05, "sport": 0.1, "ads": 0.9, "win": 1, "*": 0.5, "": 0.6}
    pages = []
    for page_id in range(1_500):
        segments = [
            rng.choice([*bad_rates, "".join(rng.choices("xyzw", k=4))])
            for _ in range(rng.randrange(4))
        ]
        is_bad = rng.random() < bad_rates.get([None, *segments][-1], 0.3)
        pages.append((page_id, segments, rng.choice([is_bad, is_bad, None])))
    templates = reference_templates(pages)

    def smooth_rate(template: str | None, prior: float) -> float:
        labels = [
            label
            for page_id, _, label in pages
            if label is not None and template in (None, templates[page_id])
        ]
        return (sum(labels) + 2 * prior) / (len(labels) + 2)

    rows = [
        (page_id, "/".join(["http://a.org", *segments]), label)
        for page_id, segments, label in pages
    ]
    result_df = classify_urls(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean"), col("bad")
    )
    purities = {
        template: pytest.approx(smooth_rate(template, smooth_rate(None, 0.1)))
        for template in set(templates.values())
    }
    expected = [
        (page_id, template, purities[template])
        for page_id, template in sorted(templates.items())
    ]
    assert collect_sorted_tuples(result_df, "page_id", "template", "purity") == expected


def test_filter_urls_blocks_unlabelled_pages_in_deep_bad_subtrees_of_neutral_host(
    spark, tmp_path, monkeypatch
):
    # Synthetic pages: no bad subtree has enough labels to be blocked on its own.
    base_url = "http://shop.example.org" + "/a" * 300
    text = "calm report " * 50
    calls = []
    descend = url_filter._descend
    content = {
        "news": [text] * 60,
        "win": [text + "Casino!"] * 5,
        "deal": ["<p>Buy</p>"] * 5,
        "free": [""] * 5,
    }
    pages = [
        {"url": f"{base_url}/{name}/{n}", "html": html}
        for name in content
        for n, html in enumerate(content[name])
    ]
    pages += [
        {"url": "http://shop.example.org" + "/a" * depth, "html": text}
        for depth in range(300)
    ]
    pages += [
        {"page_id": page_id, "url": f"{base_url}/{name}/99"}
        for page_id, name in enumerate(content)
    ]
    write_rows(
        tmp_path / "pages.parquet", "page_id long, url string, html string", pages
    )
    monkeypatch.setattr(
        url_filter, "_descend", lambda *args: calls.append(1) or descend(*args)
    )
    result_df = queries.filter_urls(spark, str(tmp_path)).dropna(subset="page_id")
    assert (
        values(result_df, "verdict", by="page_id")
        == ["allow", "block", "block", "block"]
        and len(calls) == 1
    )


def test_filter_urls_applies_longest_matching_rule(spark, data_dir, tmp_path):
    pages = read_table_rows(data_dir, "pages") + [
        {"page_id": -1 - n, "url": url} for n, url in enumerate(EDGE_CASE_URLS)
    ]
    pages += [
        {
            "page_id": -100 - n,
            "url": f"http://big.example.org/play/{n}",
            "html": "poker",
        }
        for n in range(5)
    ]
    write_rows(
        tmp_path / "pages.parquet", "page_id long, url string, html string", pages
    )
    result_df = queries.filter_urls(spark, str(tmp_path))
    actual = collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert len(actual) == len(pages) and not uses_python_udf(result_df)
    for page, (_, *actual_match, verdict) in zip(
        sorted(pages, key=lambda page: page["page_id"]), actual
    ):
        host, path, rule = reference_rule_match(page["url"])
        assert actual_match == [host, path, rule and rule.name]
        if rule or set(re.split("[^a-z]+", page.get("html", ""))).isdisjoint(
            queries.UNWANTED_WORDS
        ):
            assert verdict == (rule.verdict if rule else "allow")
    assert {verdict for page_id, *_, verdict in actual if page_id <= -100} == {"block"}


def test_generalized_and_merged_templates_classify_unlabelled_pages(spark):
    labelled = [
        (f"a.org/{section}/{n}.html", n == 0)
        for section in ("news", "sport")
        for n in range(12)
    ]
    labelled += [(f"a.org/tag/word{letter}", True) for letter in "abcdefghij"]
    labelled += [(f"b.org/tag/word{letter}", False) for letter in "abcdefghij"]
    labelled += [("c.org/once", True), ("c.org/once", True)]
    expected = {
        "a.org/news/99.html": ("/~sport/{n}.html", "allow"),
        "a.org/tag/unseen": ("/tag/*", "block"),
        "b.org/tag/unseen": ("/tag/*", "allow"),
        "c.org/once": ("/once", "allow"),
        "d.org/0123456789abcdef0/v2/x/y": ("/{id}/v{n}/x/y", "allow"),
    }
    rows = [(None, f"http://{url}", is_bad) for url, is_bad in labelled]
    rows += [(page_id, f"http://{url}", None) for page_id, url in enumerate(expected)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean"),
        "host",
        "label",
    )
    result_df = classify_urls(pages_df, col("bad"))
    actual = collect_sorted_tuples(
        result_df, "page_id", "template", "verdict", "purity"
    )
    assert len(actual) == len(rows) and [
        row[1:3] for row in actual[len(labelled) :]
    ] == list(expected.values())
    assert actual[len(labelled) + 1][3] == (10 + 2 * (12 + 2 * 0.1) / (34 + 2)) / (
        10 + 2
    )


def test_is_thin_flags_pages_with_little_visible_text(spark):
    pages = [
        None,
        "",
        f"<script>{'code ' * 100}</script><p>Buy</p>",
        "<p>" + "word " * 50_000,
        "<" * 100_000,
    ]
    df = spark.createDataFrame(list(enumerate(pages)), "n long, html string")
    assert values(df.withColumn("thin", is_thin(col("html"))), "thin", by="n") == [
        None,
        True,
        True,
        False,
        True,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], "page_id long, url string"), lit(True)
        ).collect()
        == []
    )
