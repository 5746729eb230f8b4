import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from gradehouse.llm.queries import URL_RULES
from gradehouse.llm.url_templates import Rule, filter_urls
from tests.llm.corpora import bag, words

PAGES_SCHEMA = "page_id long, url string, is_good boolean"


def pages(spark, rows):
    pages_df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], PAGES_SCHEMA
    )
    return pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "count"], lit("clash"))
    )


def expected_purities(rows, prior, parent_label_count=None):
    """Compute purity by page ID from a tree node's ``(page_id, segments, label)`` rows."""
    labels = [label for _, _, label in rows if label is not None]
    purity = (
        prior
        if len(labels) == parent_label_count
        else (sum(labels) + 5 * prior) / (len(labels) + 5)
    )
    if (
        len(rows) < 5
        or len(set(labels)) < 2
        or len({segments for _, segments, _ in rows}) == 1
    ):
        return {page_id: purity for page_id, _, _ in rows}
    sizes = Counter(segments[:1] for _, segments, _ in rows)
    positive_rate = sum(labels) / len(labels)
    branches = defaultdict(list)
    children = defaultdict(list)
    for page_id, segments, label in rows:
        branch = segments[:1] if sizes[segments[:1]] >= 5 or not segments else "*"
        branches[branch].append((page_id, segments[1:], label))
    for branch, branch_rows in branches.items():
        branch_labels = [label for _, _, label in branch_rows if label is not None]
        stddev = math.sqrt(len(branch_labels) * positive_rate * (1 - positive_rate))
        is_significant = (
            abs(sum(branch_labels) - len(branch_labels) * positive_rate) > 2.5 * stddev
        )
        children[branch if is_significant or not branch else "~"] += branch_rows
    child_purities = (
        expected_purities(child, purity, len(labels)) for child in children.values()
    )
    return {
        page_id: value
        for purities in child_purities
        for page_id, value in purities.items()
    }


def test_random_sites_match_python_reference_tree(spark):
    rng = random.Random(4)
    sites = defaultdict(list)
    rows = []
    for page_id in range(1500):
        host = rng.choices(["big", "middle", "small"], [200, 30, 1])[0]
        segments = tuple(
            rng.choices("abcdefg", [40, 30, 20, 3, 2, 1, 1], k=rng.randint(1, 3))
        )
        label = rng.choice(
            [None, *[rng.random() < (0.2 if "b" in segments else 0.9)] * 3]
        )
        sites[host].append((page_id, segments, label))
        rows.append((f"http://{host}/{'/'.join(segments)}", label))
    labels = [label for _, label in rows if label is not None]
    expected = {}
    for site in sites.values():
        expected |= expected_purities(site, (sum(labels) + 1) / (len(labels) + 1))

    actual = filter_urls(pages(spark, rows)).collect()

    assert {row.page_id: row.purity for row in actual} == pytest.approx(expected)
    assert all(
        (row.verdict == "block") == (expected[row.page_id] < 0.5) for row in actual
    )


def test_blocks_spam_at_any_depth_and_breaks_ties_by_rule_order(spark):
    rows = [
        (f"http://{depth}.test{'/a' * depth}/{section}/{slug}", section == "news")
        for depth in (5, 300)
        for section, count in [("news", 60), ("spam", 40)]
        for slug in words(count, section)
    ]
    rules = Rule("block", "a.org", "/"), Rule("allow", "org", "/x/")

    result_df = filter_urls(pages(spark, [*rows, ("http://a.org/x/", False)]), rules)

    is_allowed = [row.verdict == "allow" for row in sorted(result_df.collect())]
    assert is_allowed == [label for _, label in rows] + [False]


def test_labels_generalise_to_held_out_urls(spark, every_key_is_hot):
    labelled = []
    for language in ("en", "fr", "de"):
        site = f"https://shop.test/{language}"
        labelled += [(f"{site}/article/{slug}", True) for slug in words(20, language)]
        labelled += [(f"{site}/tag/{tag_id}", False) for tag_id in range(8)]
    labelled += [(f"https://spam.test/{slug}", False) for slug in words(20, 1)]
    labelled += [(f"https://blog.test/en/tag/{tag_id}", True) for tag_id in range(30)]
    labelled += [("https://unlucky.test/a", False)]
    held_out = {
        "https://shop.test/en/article/fresh": ("allow", "/~/article/*"),
        "https://shop.test/fr/tag/999": ("block", "/~/tag/{n}"),
        "https://shop.test/it/tag/1": ("block", "/~/tag/{n}"),
        "https://spam.test/fresh": ("block", "/*"),
        "https://blog.test/en/tag/999": ("allow", "/en/tag/{n}"),
        "https://unlucky.test/b": ("allow", "/*"),
        "https://unknown.test/a/b": ("allow", "/*/*"),
    }

    result_df = filter_urls(
        pages(spark, [*((url, None) for url in held_out), *labelled])
    )
    actual = result_df.orderBy("page_id").take(len(held_out))

    assert [(row.verdict, row.template) for row in actual] == list(held_out.values())
    global_prior = (90 + 1) / (135 + 1)
    assert [row.purity for row in actual[-2:]] == pytest.approx(
        [5 * global_prior / 6, global_prior]
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/x" * 20_000
    expected = {
        "HTTP://A.Example.ORG/en/12?/es/": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/2#/es/": ("example.org", "/en/2", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/://y": ("É.com", "/de/://y", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(url, None) for url in expected])

    result_df = filter_urls(pages_df.union(pages_df), URL_RULES)

    actual = result_df.select("host", "path", "rule", "verdict").collect()
    assert bag(actual) == bag(2 * list(expected.values()))


def test_empty_table(spark):
    assert filter_urls(pages(spark, [])).collect() == []
