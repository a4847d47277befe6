"""URL filtering using explicit allow/block rules and per-host path templates learned from labelled pages."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulsight.llm.corpus import (
    GroupStats,
    lower_ascii,
    store,
    materialize_lookup,
    text_or_empty,
    with_group_stats,
)
from haulsight.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Path components that vary between pages on any site: hexadecimal ids, UUIDs and numbers.
_PATH_VARIABLE_PATTERN = r"[0-9a-fA-F-]{16,}+|[0-9]++"
_BRANCH_KEYS = ("host", "template", "segment")
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Configuration for learning and scoring path templates.

    A segment gets its own branch if it has at least `min_labelled` labelled pages and its bad-page rate is more
    than `max_z` standard errors from the sibling median; all others collapse into the wildcard `*`. Segments deeper
    than `max_depth` collapse into a single `**`. A template's bad-page rate is smoothed towards its host's rate
    with `prior_pages` pseudo-counts, and the host's rate likewise towards the global rate. A template is blocked
    when its smoothed rate is at least `block_purity`.
    """

    min_labelled: int = 5
    max_z: float = 3.0
    max_depth: int = 6
    prior_pages: float = 5.0
    block_purity: float = 0.6


def split_url(column: str = "url") -> tuple[Column, Column]:
    """Extract the ASCII-lowercased `host` and the `path`. Both are empty if the URL is null or has no `://`."""
    host, path = (
        F.regexp_extract(text_or_empty(column), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return lower_ascii(host).alias("host"), path.alias("path")


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none. Ties go to the first listed."""

    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _normalize_path(path: Column, max_depth: int) -> Column:
    """Replace variable parts with `#`, which never occurs in a path, and segments beyond `max_depth` with `**`."""
    depth_pattern = rf"(?s)^((?:/[^/]*+){{{max_depth}}})/.*"
    return F.regexp_replace(
        F.regexp_replace(path, depth_pattern, "$1/**"), _PATH_VARIABLE_PATTERN, "#"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _find_significant_branches(shapes: DataFrame, settings: TreeSettings) -> Lookup:
    """Find segments whose bad-page rate differs significantly from the median under the same parent template."""
    has_support = F.col("labelled") >= settings.min_labelled
    segments = _sum_counts(shapes.filter(F.isnotnull("segment")), *_BRANCH_KEYS)
    branches = store(
        _sum_counts(
            segments.withColumn("segment", F.when(has_support, F.col("segment"))),
            *_BRANCH_KEYS,
        )
    )

    bad_rate = F.try_divide("bad", "labelled")
    median_rate = F.percentile_approx(bad_rate, 0.5).alias("typical")
    pooled_rate = ((F.sum("bad") + 1) / (F.sum("labelled") + 2)).alias("pooled")
    stats = with_group_stats(
        branches, ["host", "template"], median_rate, pooled_rate
    ).filter(F.isnotnull("segment"))
    std_error = F.sqrt(
        F.try_divide(F.col("pooled") * (1 - F.col("pooled")), "labelled")
    )
    significant = stats.filter(
        F.abs(bad_rate - F.col("typical")) > settings.max_z * std_error
    )
    return materialize_lookup(
        significant.select(*_BRANCH_KEYS, F.lit(True).alias("is_distinct")),
        *_BRANCH_KEYS,
    )


def _learn_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add a `template` for each normalized path (`shape`), building all hosts' trees together, one level per pass."""
    segments = F.split("shape", "/")
    roots = materialize_lookup(
        shapes.withColumn("template", F.lit("")),
        "host",
        "shape",
        depth=F.max(F.size(segments) - 1),
    )
    shapes = roots.table
    for level in range(1, (roots.measures["depth"] or 0) + 1):
        level_df = shapes.withColumn("segment", F.get(segments, level))
        segment = F.col("segment")
        if level <= settings.max_depth:
            level_df = _find_significant_branches(level_df, settings).join(level_df)
            segment = F.when(F.col("is_distinct"), segment).when(
                segment.isNotNull(), "*"
            )
        shapes = store(
            level_df.withColumn(
                "template", F.concat_ws("/", "template", segment)
            ).select(*shapes.columns)
        )
    return shapes


def _compute_template_purity(shapes: DataFrame, settings: TreeSettings) -> GroupStats:
    """Return each normalized path's `template` and that template's `purity` (its smoothed bad-page rate)."""

    def smooth_rate(prior: Column) -> Column:
        return F.try_divide(
            F.sum("bad") + settings.prior_pages * prior,
            F.sum("labelled") + settings.prior_pages,
        )

    global_rate = shapes.agg(smooth_rate(F.lit(0))).first()[0]
    host_rates = store(
        with_group_stats(
            shapes, ["host"], smooth_rate(F.lit(global_rate)).alias("of_host")
        ).drop("members")
    )
    scored = with_group_stats(
        host_rates,
        ["host", "template"],
        smooth_rate(F.first("of_host")).alias("purity"),
    )
    return GroupStats(
        scored.selectExpr("host", "shape", "template", "purity", "pages AS members"),
        "host",
        "shape",
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each `page_id` and `url` row.

    `is_bad` is the page label, null for unlabelled pages. The verdict comes from the longest matching rule, falling
    back to the page's template. With no labels, every template is allowed. Null and malformed URLs are grouped
    under an empty host and path. Duplicate rows are all counted and classified; ids are only passed through.

    The trees are built from counts per host and normalized path, so the cost for a large host depends on its
    number of distinct normalized paths rather than its number of pages.
    """
    parsed = pages.select("page_id", *split_url(), is_bad.alias("is_bad"))
    urls = store(
        parsed.withColumn("shape", _normalize_path(F.col("path"), settings.max_depth))
    )
    counts = (
        F.count("*").alias("pages"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    shapes = _learn_templates(urls.groupBy("host", "shape").agg(*counts), settings)

    scored = _compute_template_purity(shapes, settings).join(urls)
    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, BLOCK
    ).otherwise(ALLOW)
    return scored.withColumn(
        "fitting", match_longest_rule(F.col("host"), F.col("path"), rules)
    ).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.name").alias("rule"),
        F.coalesce("fitting.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )
