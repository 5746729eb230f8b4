"""Filter URLs using a per-host tree of path templates learned from labelled pages.

The trees for all hosts are built together, level by level, from counts per distinct path shape:

1. Numbers and ids in a segment are normalized to ``{n}`` and ``{id}``. Segments that are rare
   under a node are also treated as variable and replaced with the wildcard ``*``.
2. Branches whose fraction of good pages does not differ significantly from their parent's are
   merged into ``~``, so that their subtrees pool their labels.
3. A node's purity is its fraction of good pages, smoothed towards the purity of its parent.
4. A node becomes a leaf when its labels agree, its remaining paths are identical, or it has too
   few pages to split. There is no depth limit, and each iteration reads only non-leaf nodes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    split,
    sqrt,
    struct,
    substr,
    translate,
    try_divide,
    when,
    zip_with,
)

from gradehouse.llm.corpus import CheckpointManager
from gradehouse.operators.salting import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"(?<![\p{Alnum}-])(?=[a-fA-F-]*+\d)[\p{XDigit}-]{16,}+(?!\p{Alnum})"
_NODE_KEY = ["host", "template"]
_SHAPE_KEY = ["host", "shape"]
_COUNT_COLUMNS = "count", "labelled", "good"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring the template tree.

    ``min_pages``    minimum page count for a segment not to be replaced with a wildcard
    ``min_z``        z-score against the parent above which a branch is kept separate
    ``prior_pages``  smoothing weight of the parent's purity, as a number of labels
    ``min_purity``   purity threshold below which a template is blocked
    """

    min_pages: int = 5
    min_z: float = 2.5
    prior_pages: float = 5.0
    min_purity: float = 0.5


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Assign a verdict to each row of ``page_id``, ``url`` and the nullable label ``is_good``.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the
    ``verdict``, and the URL's ``template`` and its ``purity``. A matching rule overrides the tree,
    and the first rule wins ties in length. A URL that is null or has no ``://`` gets an empty host
    and path. A host without labels gets the corpus purity, which is 1 if there are no labels.
    Long paths are not truncated. Duplicate rows are all counted and returned. Other columns are
    ignored.
    """
    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, _URL_PATTERN, 2)
    shape = regexp_replace(regexp_replace(path, _ID_PATTERN, "{id}"), r"\d+", "{n}")
    url_parts = host.alias("host"), path.alias("path"), shape.alias("shape")

    with CheckpointManager(pages.sparkSession) as checkpoint:
        urls = checkpoint.keep(pages.select("page_id", *url_parts, "is_good"), "urls")
        leaves = checkpoint.keep(
            _build_template_tree(checkpoint, urls, settings), "url-templates"
        )
    scored_urls = salted_join(urls, leaves.drop("count"), _SHAPE_KEY, "inner", leaves)
    tree_verdict = when(col("purity") < settings.min_purity, BLOCK).otherwise(ALLOW)
    return scored_urls.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", tree_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), result)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = lit(None).cast("struct<rule:string,verdict:string>")
    return coalesce(*map(match_rule, longest_first), no_match)


def _build_template_tree(
    checkpoint: CheckpointManager, urls: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Return the ``template``, ``purity`` and page ``count`` for each host and shape.

    During traversal, each shape also carries its remaining segments in ``rest`` and its node's
    unsmoothed fraction of good pages in ``share``.
    """
    shapes = checkpoint(
        urls.groupBy(*_SHAPE_KEY).agg(
            count("*").alias("count"),
            count("is_good").alias("labelled"),
            count_if("is_good").alias("good"),
        )
    )
    (corpus_purity,) = shapes.agg((F.sum("good") + 1) / (F.sum("labelled") + 1)).first()
    hosts = checkpoint(shapes.groupBy("host").agg(*_sum_counts()))
    roots = hosts.select(
        "host", *_estimate_node_stats(lit(corpus_purity).cast("double"), settings)
    )
    root_columns = {"template": lit(""), "rest": split(substr("shape", lit(2)), "/")}
    shapes = salted_join(shapes, roots, ["host"], "inner", hosts).withColumns(
        root_columns
    )

    leaf_template = concat("template", repeat(lit("/*"), size("rest"))).alias(
        "template"
    )
    # An exhausted path gets an empty segment, which separates it from longer paths.
    segment = coalesce(concat(lit("/"), get("rest", 0)), lit(""))
    next_columns = {"segment": segment, "rest": F.slice("rest", 2, size("rest"))}
    leaves = []
    while True:
        shapes = _skip_shared_segments(checkpoint, checkpoint(shapes), settings)
        leaves.append(
            shapes.filter("is_leaf").select(
                *_SHAPE_KEY, leaf_template, "purity", "count"
            )
        )
        if (frontier := shapes.filter("NOT is_leaf")).isEmpty():
            return reduce(DataFrame.union, leaves)
        shapes = _descend_to_children(
            checkpoint, frontier.withColumns(next_columns), settings
        )


def _skip_shared_segments(
    checkpoint: CheckpointManager, shapes: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Advance each node past the common prefix of its paths and add the ``is_leaf`` flag."""
    min_path = F.min("rest")
    max_path = F.max("rest")
    page_count = F.sum("count")
    segment_matches = zip_with(
        min_path, max_path, lambda left, right: left.eqNullSafe(right)
    )
    prefix_length = (
        array_position(array_append(segment_matches, False), False).cast("int") - 1
    )
    is_small = page_count < settings.min_pages
    labels_agree = F.sum("good").isin(0, F.sum("labelled"))
    nodes = checkpoint(
        shapes.groupBy(*_NODE_KEY).agg(
            page_count.alias("count"),
            when(is_small, 0).otherwise(prefix_length).alias("shared"),
            (is_small | labels_agree | (min_path == max_path)).alias("is_leaf"),
        )
    )
    updates = {
        "template": concat_ws("/", "template", F.slice("rest", 1, col("shared"))),
        "rest": F.slice("rest", col("shared") + 1, size("rest")),
    }
    return checkpoint(
        salted_join(shapes, nodes.drop("count"), _NODE_KEY, "inner", nodes).withColumns(
            updates
        )
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _estimate_node_stats(
    prior: Column, settings: TreeSettings, update_prior: Column | bool = True
) -> list[Column]:
    """Return a node's ``purity``, ``share`` and ``evidence`` (label count) columns."""
    weight = settings.prior_pages
    smoothed = (col("good") + weight * prior) / (col("labelled") + weight)
    return [
        when(lit(update_prior), smoothed).otherwise(prior).alias("purity"),
        try_divide("good", "labelled").alias("share"),
        col("labelled").alias("evidence"),
    ]


def _descend_to_children(
    checkpoint: CheckpointManager, shapes: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Assign each shape to the child node for its ``segment``."""
    segment_key = [*_NODE_KEY, "segment"]
    stat_columns = ["purity", "share", "evidence"]
    is_variable = (col("count") < settings.min_pages) & (col("segment") != "")
    segments = checkpoint(
        shapes.groupBy(*segment_key, *stat_columns)
        .agg(*_sum_counts())
        .withColumn("branch", when(is_variable, "/*").otherwise(col("segment")))
    )

    expected_good = col("labelled") * col("share")
    std_error = sqrt(expected_good * (1 - col("share")))
    is_significant = F.abs(col("good") - expected_good) > settings.min_z * std_error
    keep_separate = is_significant | (col("branch") == "")
    branches = checkpoint(
        segments.groupBy(*_NODE_KEY, "branch", *stat_columns)
        .agg(*_sum_counts())
        .withColumn("child", when(keep_separate, col("branch")).otherwise("merged"))
    )

    is_single_branch = F.min("branch") == F.max("branch")
    child_name = when(is_single_branch, F.min("branch")).otherwise("/~").alias("name")
    children = checkpoint(
        branches.groupBy(*_NODE_KEY, "child", *stat_columns).agg(
            *_sum_counts(), child_name
        )
    )
    # Avoid double-counting labels when a child has all of its parent's labels.
    estimates = _estimate_node_stats(
        col("purity"), settings, col("labelled") < col("evidence")
    )
    child_stats = children.select(*_NODE_KEY, "child", "name", *estimates)

    branch_lookup = salted_join(
        branches.select(*_NODE_KEY, "child", "branch"),
        child_stats,
        [*_NODE_KEY, "child"],
        "inner",
        children,
    )
    segment_lookup = salted_join(
        segments.select(*segment_key, "branch"),
        branch_lookup,
        [*_NODE_KEY, "branch"],
        "inner",
        branches,
    )
    child_shapes = salted_join(
        shapes.drop(*stat_columns), segment_lookup, segment_key, "inner", segments
    )
    template = concat("template", "name").alias("template")
    return child_shapes.select(
        *_SHAPE_KEY, *_COUNT_COLUMNS, "rest", template, *stat_columns
    )
