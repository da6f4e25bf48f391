"""URL classification with static rules and per-host learned path templates, using only DataFrame functions.

Each host's paths form a tree of arbitrary depth, which is generalised from the root down:

1. Numbers and hexadecimal ids in a segment become ``{n}`` and ``{id}``. The normalised path is called its shape.
2. If a node has many rare children, such as titles or user names, they collapse into a single ``*`` wildcard.
3. Children with statistically indistinguishable bad-page rates are merged, pooling their labels. The merged node is
   named ``~`` followed by the child with the most labels (ties go to the most bad pages, then the last by name).

Each iteration advances every branch to its next branch point. A branch is complete when it has no branch points left,
or too few paths and labels to generalise, so path depth alone does not add iterations.

A template is rejected if its bad-page rate is still high after smoothing towards the rate of its host.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_element_at,
    when,
    zip_with,
)

from filmlake.llm.groups import SaltedGroups
from filmlake.runtime import IterationResults, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_HEX_ID = "(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9A-Fa-f]{16,}+)(?![0-9A-Za-z])"
_COUNTS = "pages", "labelled", "bad"
_NODE = "host", "template"
# Siblings are first bucketed into this many bands by bad-page rate, which bounds the work per node at any fan-out.
_BANDS = 20
_LEADER = "struct<labelled: long, bad: long, segment: string>"
_RUNS = f"array<struct<band: long, labelled: long, bad: long, members: long, leader: {_LEADER}>>"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for generalising paths and classifying templates.

    A child with fewer than ``common_pages`` pages is rare, and ``rare_siblings`` or more rare children collapse into a
    wildcard. Branches with at least ``testable_labels`` labels are merged if their bad-page rates fall in the same 5%
    band. Bands are then merged in ascending order while they are within ``merge_z`` standard errors. Smoothing adds
    ``prior_labels`` pseudo-counts, at the host's rate for a template and at ``prior_share`` for a host.
    """

    common_pages: int = 3
    rare_siblings: int = 8
    testable_labels: int = 5
    merge_z: float = 1.96
    prior_labels: float = 2.0
    prior_share: float = 0.1
    rejected_purity: float = 0.8


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the (name, verdict) of the longest matching rule, or null if none matches. The earlier rule wins ties."""
    matched_rule = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        matched_rule = matched_rule.when(
            is_match,
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
    return matched_rule


def _visible_text(html: Column) -> Column:
    return regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>", " ")


def is_thin(html: Column, min_letters: int = 200) -> Column:
    """Label a page by whether its visible text has fewer than ``min_letters`` letters. Null if ``html`` is null."""
    return ~_visible_text(html).rlike(rf"\A(?:\P{{L}}*+\p{{L}}){{{min_letters}}}+")


def contains_any_word(html: Column, words: Sequence[str]) -> Column:
    """Label a page by whether its visible text contains any of ``words``, ignoring case."""
    return _visible_text(html).rlike(rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b")


def classify_urls(
    pages: DataFrame,
    bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, host, path, rule, verdict, ``template`` and ``purity`` (smoothed template bad-page rate).

    ``bad`` labels a row as true or false; null leaves it unlabelled. The verdict comes from the matching rule and
    falls back to the template, so a few labelled pages can classify all similar URLs. URLs that are null or have no
    ``://`` get an empty host and path and are classified as one group. Duplicate rows and null ids are counted like
    any other row, other columns are ignored, and empty input produces empty output.
    """
    url, purity = col(url_column), col("purity")
    parsed_df = pages.select(id_column, url_host(url), url_path(url), bad).toDF(
        "id", "host", "path", "label"
    )
    shape = regexp_replace(regexp_replace("path", _HEX_ID, "{id}"), "[0-9]+", "{n}")
    parsed_df = materialize(parsed_df.withColumn("shape", shape))

    count_aggs = {
        "pages": count("*"),
        "labelled": count("label"),
        "bad": count_if("label"),
    }
    shape_groups = SaltedGroups(parsed_df, ["host", "shape"], "id", **count_aggs)
    scored_df = shape_groups.attach(
        _with_purity(_with_templates(shape_groups.table, settings), settings)
    )

    rule = longest_matching_rule(col("host"), col("path"), rules)
    template_verdict = when(purity >= settings.rejected_purity, BLOCK).otherwise(ALLOW)
    verdict_columns = rule["name"].alias("rule"), coalesce(
        rule["verdict"], template_verdict
    ).alias("verdict")
    return scored_df.select(
        col("id").alias(id_column), "host", "path", *verdict_columns, "template", purity
    )


def _sums(prefix: str) -> dict[str, Column]:
    return {f"{prefix}_{name}": F.sum(name) for name in _COUNTS}


def _with_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add each shape's ``template``. During traversal it holds the current node and ``rest`` the remaining segments."""
    # Backslash-escape literal segments that could be mistaken for a wildcard or a merged branch.
    segments = split(regexp_replace("shape", r"/([*~\\])", r"/\\$1"), "/")
    initial_columns = {
        "template": lit(""),
        "rest": F.slice(segments, 2, size(segments)),
    }
    branch_results = IterationResults()
    step_results = IterationResults()
    active_df = step_results.replace(shapes.withColumns(initial_columns))
    while not (
        active_df := branch_results.store(
            _advance_to_next_branch(active_df, settings)
        ).filter("size(rest) > 0")
    ).isEmpty():
        active_df = step_results.replace(_descend(active_df, settings))
    return branch_results.all_rows().filter("size(rest) = 0").drop("rest")


def _advance_to_next_branch(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Advance past single-child nodes, or to the end of the path if the subtree cannot be generalised."""
    can_generalise = (count("*") >= settings.rare_siblings) | (
        F.sum("labelled") >= 2 * settings.testable_labels
    )
    with_last_df = SaltedGroups(
        shapes, _NODE, "shape", last=when(can_generalise, F.max("rest"))
    ).attach()
    first_mismatch = nullif(
        array_position(zip_with("rest", "last", lambda x, y: x != y), True), lit(0)
    )
    with_fork_df = SaltedGroups(
        with_last_df.withColumn("parting", first_mismatch),
        _NODE,
        "shape",
        fork=F.min("parting"),
    ).attach()
    prefix_length = coalesce(col("fork") - 1, size("rest")).cast("int")
    return _advance_segments(with_fork_df, F.slice("rest", 1, prefix_length)).select(
        *shapes.columns
    )


def _advance_segments(shapes: DataFrame, names: Column) -> DataFrame:
    """Append ``names`` to each shape's ``template`` and drop the same number of leading segments from ``rest``."""
    remaining = F.slice("rest", size(names) + 1, size("rest"))
    return shapes.withColumns(
        {"template": concat_ws("/", "template", names), "rest": remaining}
    )


def _descend(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Generalise each shape's next segment and advance to the resulting child node."""
    child_groups = SaltedGroups(
        shapes.withColumn("segment", col("rest")[0]),
        [*_NODE, "segment"],
        "shape",
        **_sums("child"),
    )
    is_rare = col("child_pages") < settings.common_pages
    is_testable = col("child_labelled") >= settings.testable_labels
    banded_df = child_groups.table.withColumn(
        "band", when(is_testable, expr(f"{_BANDS} * child_bad div child_labelled"))
    )
    band_aggs = {
        "labelled": F.sum("child_labelled"),
        "bad": F.sum("child_bad"),
        "members": count("*"),
        "leader": F.max(struct("child_labelled", "child_bad", "segment")),
    }
    band_groups = SaltedGroups(
        banded_df, [*_NODE, "band"], "segment", rare=count_if(is_rare), **band_aggs
    )
    sorted_bands = sort_array(
        collect_list(when(isnotnull("band"), struct("band", *band_aggs)))
    ).cast(_RUNS)
    node_aggs = {
        "all_rare": F.sum("rare"),
        "runs": _merged(sorted_bands, settings.merge_z),
    }
    matching_run = get(
        F.filter("runs", lambda run: run["band"] >= col("band")), 0
    ).alias("run")
    siblings_df = (
        SaltedGroups(band_groups.table, _NODE, "band", **node_aggs)
        .attach()
        .select("*", matching_run)
        .drop("runs", *band_aggs)
    )

    generalised = when(is_rare & (col("all_rare") >= settings.rare_siblings), "*")
    generalised = generalised.when(
        col("run.members") > 1, concat(lit("~"), "run.leader.segment")
    )
    generalised_df = child_groups.attach(
        band_groups.attach(siblings_df).withColumn(
            "general", generalised.otherwise(col("segment"))
        )
    )
    return _advance_segments(generalised_df, array("general")).select(*shapes.columns)


def _merged(bands: Column, z_threshold: float) -> Column:
    """Merge consecutive bands with similar rates into runs, each with its last band, totals and top-ranked child."""

    def merge_band(runs: Column, band: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        totals = (
            last_run[name] + band[name] for name in ("labelled", "bad", "members")
        )
        extended_run = array(
            struct(band["band"], *totals, greatest(last_run["leader"], band["leader"]))
        ).cast(_RUNS)
        merged_runs = concat(F.slice(runs, 1, size(runs) - 1), extended_run)
        return when(
            _have_similar_proportions(last_run, band, z_threshold), merged_runs
        ).otherwise(array_append(runs, band))

    return aggregate(bands, array().cast(_RUNS), merge_band)


def _have_similar_proportions(one: Column, other: Column, z_threshold: float) -> Column:
    """Check whether two branches have similar bad-page rates, using a two-proportion z-test on (labelled, bad)."""
    pooled_rate = (one["bad"] + other["bad"]) / (one["labelled"] + other["labelled"])
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / one["labelled"] + 1 / other["labelled"])
    )
    return F.abs(
        one["bad"] / one["labelled"] - other["bad"] / other["labelled"]
    ) <= z_threshold * sqrt(variance)


def _with_purity(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    def smooth_rate(bad: Column, labelled: Column, prior: Column | float) -> Column:
        return (bad + settings.prior_labels * prior) / (
            labelled + settings.prior_labels
        )

    bad = col("template_bad")
    labelled = col("template_labelled")
    template_groups = SaltedGroups(
        shapes, ["host", "template"], "shape", **_sums("template")
    )
    host_rate = smooth_rate(F.sum(bad), F.sum(labelled), settings.prior_share)
    templates_df = SaltedGroups(
        template_groups.table, ["host"], "template", host_share=host_rate
    ).attach()
    return template_groups.attach(
        templates_df.withColumn("purity", smooth_rate(bad, labelled, col("host_share")))
    )
