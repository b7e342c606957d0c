"""Test listed URL rules on fixed cases and mined rules against brute force. URLs are synthetic."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import lit

from clickmere.llm.url_filters import filter_urls, build_listed_rules, mine_block_rules
from tests.comparison import final_plan
from tests.rows import make_frame, collect_sorted_tuples

URLS = "page_id long, url string"
LABELLED = "url string, blocked boolean"
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


@pytest.fixture(scope="module")
def mined(spark):
    """Rules mined from data where neither ``free`` nor ``chips`` alone predicts a block."""
    labels = {"free.net/chips": True, "free.net/books": False, "shop.net/chips": False}
    rows = [
        (f"http://{url}/{i}", blocked)
        for url, blocked in labels.items()
        for i in range(5)
    ]
    rows += [("http://rare.net/", True)] * 50 + [
        (None, True),
        ("http://free.net/chips", None),
    ]
    return mine_block_rules(make_frame(spark, LABELLED, rows))


def test_urls_are_parsed_and_longest_matching_rule_applies(spark, frame, mined):
    long_path = "/de/" + "x/" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG/Es/#/x": ("www.Éxample.org", "/Es/", "org/", "allow"),
        "x://a.example.org/es/1?u=y://b/": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/de/", "block"),
        "http://free.com/en/chips": ("free.com", "/en/chips", None, "block"),
        "http://free.com/fr/chips": ("free.com", "/fr/chips", "com/fr/", "allow"),
        "http://chips.com/free": ("chips.com", "/free", None, "allow"),
    }
    result_df = filter_urls(
        frame(URLS, list(enumerate(cases))), build_listed_rules(spark, URL_RULES), mined
    )
    actual = collect_sorted_tuples(
        result_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_filter_handles_ties_duplicates_and_column_name_collisions(frame, mined):
    rules = [("a.org", "/", "allow"), ("org", "/ab", "block"), (None, "/", "allow")] * 2
    listed_rules_df = frame("host string, path string, verdict string", rules)
    pages_df = frame(URLS, [(None, "http://a.org/ab")] * 2)
    pages_df = pages_df.withColumns(
        dict.fromkeys(["verdict", "mined", "row"], lit("mine"))
    )
    actual = collect_sorted_tuples(
        filter_urls(pages_df, listed_rules_df, mined), "mined", "rule", "verdict"
    )
    assert actual == [("mine", "org/ab", "block")] * 2
    assert filter_urls(pages_df.limit(0), listed_rules_df.limit(0), mined).isEmpty()


def test_mines_only_the_predictive_token_combination(mined):
    expected_rule = (["host:free", "path:chips"], 5, 1.0)
    assert collect_sorted_tuples(mined, "tokens", "support", "confidence") == [
        expected_rule
    ]


@pytest.mark.parametrize("max_tokens", [10, 4, 1])
def test_mined_rules_match_minimal_high_confidence_itemsets(
    frame, many_partitions, max_tokens
):
    rng, examples = Random(4), []
    for _ in range(400):
        tokens = set(rng.sample("abcdefg", rng.randint(1, 5)))
        should_block = {"a", "b"} <= tokens or {"c", "d", "e"} <= tokens
        examples.append((tokens, should_block != (rng.random() < 0.05)))

    expected = []
    for subset in (
        set(c) for size in range(1, 6) for c in combinations("abcdefg", size)
    ):
        labels = [blocked for tokens, blocked in examples if subset <= tokens]
        meets_thresholds = sum(labels) >= 6 and sum(labels) / len(labels) >= 0.9
        if meets_thresholds and not any(
            rule_tokens <= subset for rule_tokens, _ in expected
        ):
            expected.append((subset, sum(labels)))

    rows = [
        (f"x://{i}/{'-'.join(tokens)}", blocked)
        for i, (tokens, blocked) in enumerate(examples)
    ]
    rules_df = mine_block_rules(
        frame(LABELLED, rows), min_count=6, max_tokens=max_tokens
    )
    rules = collect_sorted_tuples(rules_df, "tokens", "support")
    assert rules == sorted(
        ([f"path:{t}" for t in sorted(tokens)], n) for tokens, n in expected
    )
    assert len(rules) >= 2


def test_many_shared_tokens_do_not_cause_combinatorial_explosion(frame):
    path = "/".join(f"w{n}" for n in range(60))
    labelled_df = frame(LABELLED, [(f"x://1/{path}/{i}", True) for i in range(4)])
    assert mine_block_rules(labelled_df, max_tokens=5).count() == 60


def test_rule_is_mined_despite_many_higher_confidence_tokens(frame):
    path = "/".join(f"w{n}" for n in range(60))
    labels = {f"{path}/free/chips": True, path: False}
    labels |= {
        f"{page}/{word}": False for page in range(3) for word in ("free", "chips")
    }
    rows = [
        (f"x://{i}/{url}", blocked) for url, blocked in labels.items() for i in range(4)
    ]
    rules = collect_sorted_tuples(mine_block_rules(frame(LABELLED, rows)), "tokens")
    pairs = [
        [f"path:{word}", f"path:w{n}"] for word in ("chips", "free") for n in range(60)
    ]
    assert rules == sorted(
        (tokens,) for tokens in [["path:chips", "path:free"], *pairs]
    )


def test_empty_training_data_blocks_nothing(spark, frame):
    empty_rules_df = mine_block_rules(frame(LABELLED, []))
    result_df = filter_urls(
        frame(URLS, [(1, "x://a/b")]),
        build_listed_rules(spark, URL_RULES),
        empty_rules_df,
    )
    assert collect_sorted_tuples(result_df, "verdict") == [("allow",)]


def test_filter_plan_has_no_python_udfs_or_nested_loop_joins(spark, frame, mined):
    result_df = filter_urls(
        frame(URLS, [(1, "x://a.org/")]), build_listed_rules(spark, URL_RULES), mined
    )
    plan = final_plan(result_df)
    assert not any(
        node in plan for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
