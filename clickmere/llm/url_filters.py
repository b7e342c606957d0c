"""URL filtering with allow/block lists and association rules mined from labelled URLs.

Everything here is a DataFrame operation. Both kinds of rules are tables of any size, matched with
equi-joins: listed rules on host suffixes, and mined rules on their rarest token.
"""

import string
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from clickmere.operators.joins import lookup_join, small_lookup_join
from clickmere.session import checkpoint

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
URL_TOKEN_PATTERN = r"\p{L}[\p{L}\p{N}]*"


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(coalesce(url, lit("")), HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct host and path tokens, such as ``host:shop`` and ``path:cart``."""

    def tokenize(prefix: str, component: Column) -> Column:
        words = regexp_extract_all(lower(component), lit(URL_TOKEN_PATTERN), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_union(tokenize("host", url_host(url)), tokenize("path", url_path(url)))


def build_listed_rules(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """Build a ``host``, ``path``, ``verdict`` table from entries like ``"org/en/": "block"``."""
    rule = concat(lit("://"), "key")
    entries = create_map(*(lit(part) for entry in verdicts.items() for part in entry))
    rows = spark.range(1, numPartitions=1).select(explode(entries))
    return rows.select(
        url_host(rule).alias("host"),
        url_path(rule).alias("path"),
        col("value").alias("verdict"),
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 4,
    min_confidence: float = 0.9,
    max_tokens: int = 10,
) -> DataFrame:
    """Mine the minimal sets of ``url`` tokens that predict the ``blocked`` label.

    FP-growth finds the itemsets (``tokens``) that occur in at least a ``min_support`` fraction of
    blocked URLs, and in at least ``min_count`` of them. An itemset is a rule if at least
    ``min_confidence`` of the labelled URLs containing it are blocked and no proper subset is a
    rule. Its ``support`` (a count) and ``confidence`` are exact. ``key`` is the rule's rarest
    token, used as its join key.

    FP-growth would enumerate all ``2**n`` subsets of ``n`` co-occurring tokens. For URLs with more
    than ``max_tokens`` frequent tokens, itemsets are instead grown level-wise and pruned once they
    can no longer become a rule. All rules are found regardless of ``max_tokens``.

    Rows are deduplicated, conflicting labels count once each, and rows with nulls are dropped.
    Returns no rules if there are no blocked URLs.
    """
    examples = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = checkpoint(examples.withColumn("held", url_tokens(col("url"))))
    support_threshold = max(min_count, min_support * examples.filter("blocked").count())
    is_frequent = col("support") >= support_threshold
    is_confident = col("confidence") >= min_confidence

    occurrences = examples.select("url", "blocked", explode("held").alias("key"))
    singletons = occurrences.groupBy("key", array("key").alias("tokens")).agg(
        *_itemset_metrics()
    )
    singletons = checkpoint(singletons.filter(is_frequent))

    def evaluate_itemsets(itemsets: DataFrame) -> DataFrame:
        items = itemsets.select("tokens", explode("tokens").alias("key"))
        rarest_token = F.min(struct("holders", "key"))["key"].alias("key")
        keyed = (
            lookup_join(items, singletons.drop("tokens"), ["key"])
            .groupBy("tokens")
            .agg(rarest_token)
        )
        metrics = (
            _match_token_rules(examples, keyed)
            .groupBy("key", "tokens")
            .agg(*_itemset_metrics())
        )
        return metrics.filter(is_frequent)

    # A token that is a rule on its own cannot be part of another minimal rule.
    seeds = singletons.filter(~is_confident)
    baskets = lookup_join(
        occurrences.filter("blocked"), seeds, ["key"], "left_semi"
    ).groupBy("url")
    baskets = checkpoint(
        baskets.agg(sort_array(collect_list("key")).alias("held")).drop("url")
    )
    is_long = size("held") > max_tokens
    candidates = [
        singletons,
        evaluate_itemsets(
            _mine_frequent_itemsets(baskets.filter(~is_long), support_threshold).filter(
                "size(tokens) > 1"
            )
        ),
        *_grow_itemsets(
            baskets.filter(is_long), seeds, evaluate_itemsets, is_confident
        ),
    ]
    rules = reduce(DataFrame.unionByName, candidates).filter(is_confident)
    rules = checkpoint(rules.drop("holders").distinct())

    redundant = _match_token_rules(
        rules.select(col("tokens").alias("held")), rules
    ).filter("held != tokens")
    return rules.join(
        redundant.select(col("held").alias("tokens")), "tokens", "left_anti"
    )


def filter_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` based on each row's ``url``.

    A listed rule matches its host and all subdomains when its path is a prefix of the URL's path.
    The longest match is the ``rule`` and determines the verdict; block wins ties. If none matches,
    the verdict is block when the URL contains all tokens of a mined rule, and allow otherwise.
    ``mined_rule`` holds the tokens of the highest-confidence mined match, even if overridden.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Listed rules
    with nulls are ignored. Duplicate rows are preserved, and existing columns with the same names
    are replaced.
    """
    urls = pages.select("url")
    mined_matches = _match_token_rules(
        urls.withColumn("held", url_tokens(col("url"))), mined_rules
    ).select("url", struct("confidence", "support", "tokens").alias("mined"))
    best_matches = (
        _match_listed_rules(urls, listed_rules)
        .unionByName(mined_matches, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.max("listed").alias("listed"), F.max("mined").alias("mined"))
    )

    fallback_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    new_columns = {
        "host": url_host(col("url")),
        "path": url_path(col("url")),
        "rule": col("listed.rule"),
        "verdict": coalesce("listed.verdict", fallback_verdict),
        "mined_rule": col("mined.tokens"),
    }
    rows = pages.drop(*new_columns).select("url", struct("*").alias("row"))
    return lookup_join(rows, best_matches, ["url"], "left").select(
        "row.*", *(column.alias(name) for name, column in new_columns.items())
    )


def _itemset_metrics() -> tuple[Column, Column, Column]:
    n_blocked = count_if("blocked")
    n_matches = count("*")
    confidence = n_blocked / n_matches
    return (
        n_blocked.alias("support"),
        confidence.alias("confidence"),
        n_matches.alias("holders"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, support_threshold: float) -> DataFrame:
    itemsets = baskets.select(col("held").alias("items"))
    n_baskets = baskets.count()
    if n_baskets >= max(support_threshold, 1):
        # Subtract 0.5 so rounding cannot raise the minimum count Spark derives from minSupport.
        itemsets = (
            FPGrowth(minSupport=max(support_threshold - 0.5, 0) / n_baskets)
            .fit(itemsets)
            .freqItemsets
        )
    else:
        itemsets = itemsets.limit(0)
    return itemsets.select(sort_array("items").alias("tokens"))


def _grow_itemsets(
    baskets: DataFrame,
    seeds: DataFrame,
    evaluate_itemsets: Callable[[DataFrame], DataFrame],
    is_confident: Column,
) -> Iterator[DataFrame]:
    """Yield, by size, the frequent itemsets in ``baskets`` that could be or grow into minimal rules.

    No proper subset of such an itemset meets the confidence threshold, and each token reduces the
    number of matching URLs: one that does not is redundant in any rule (Bastide et al., 2000).
    """
    if baskets.isEmpty():
        return
    baskets = checkpoint(baskets.distinct())
    while not seeds.isEmpty():
        new_token = explode(array_except("held", "tokens")).alias("added")
        extensions = (
            _match_token_rules(baskets, seeds)
            .select("tokens", "holders", new_token)
            .distinct()
        )
        candidates = (
            extensions.groupBy(
                sort_array(array_append("tokens", col("added"))).alias("tokens")
            )
            .agg(count("*").alias("n_subsets"), F.min("holders").alias("fewest"))
            .filter("n_subsets = size(tokens)")
        )
        candidates = checkpoint(candidates)
        itemsets = (
            evaluate_itemsets(candidates)
            .join(candidates, "tokens")
            .filter("holders < fewest")
        )
        itemsets = checkpoint(itemsets.select(*seeds.columns))
        yield itemsets
        seeds = itemsets.filter(~is_confident)


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose ``tokens`` are a subset of the row's ``held`` tokens."""
    probes = df.withColumn("key", explode("held"))
    return small_lookup_join(probes, rules, ["key"]).filter(
        "size(array_except(tokens, held)) = 0"
    )


def _match_listed_rules(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    name = concat("host", "path")
    rules = listed_rules.dropna(subset=["host", "path", "verdict"]).select(
        col("host").alias("suffix"),
        col("path").alias("prefix"),
        struct(length(name).alias("length"), "verdict", name.alias("rule")).alias(
            "listed"
        ),
    )
    max_labels = rules.select(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    probes = urls.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    probes = probes.withColumn("suffix", explode(array_distinct(suffixes)))
    matches = small_lookup_join(probes, rules, ["suffix"]).filter(
        "startswith(path, prefix)"
    )
    return matches.select("url", "listed")
