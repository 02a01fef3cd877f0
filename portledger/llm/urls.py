"""URL filtering with an explicit allow/block list and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. Those with enough support and
confidence become rules, and an inverted index maps a URL's tokens to the few rules that could match it.
Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from portledger.llm.frames import pack_row, unpack_row
from portledger.operators.joins import lookup, union_all
from portledger.scratch import materialize

# Captures the host, path and query after the first "://", each up to its terminating delimiter.
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule must match at least `min_count` blocked URLs and a `min_support` fraction of all blocked URLs, and reach
    `min_confidence`. URLs with more than `wide_tokens` frequent tokens are mined separately, which affects the
    plan but never the resulting rules.
    """

    min_support: float = 0.002
    min_count: int = 5
    min_confidence: float = 0.9
    wide_tokens: int = 10


def url_host(url: Column) -> Column:
    """Extract the host, including port and user info, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no "://".
    """
    return translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _URL_PATTERN, group_index), lit("")
    )


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase letter sequences, each prefixed with the URL part it came from."""

    def tokenize(group_index: int, prefix: str) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group_index)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


def filter_urls(
    pages: DataFrame,
    url_list: DataFrame,
    mined_rules: DataFrame,
    url: str = "url",
    key: str = "page_id",
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence`. No rows are dropped.

    An entry in `url_list` (`host`, `path`, `verdict`) matches URLs on its host or any subdomain whose path starts
    with the entry's path. The longest match is reported as `rule` and sets the verdict; block wins ties. A URL with
    no matching entry is blocked if it matches any of `mined_rules` (see `mine_block_rules`), and allowed otherwise.
    The mined rule with the highest confidence is reported.

    A null URL has an empty host and path and no tokens. `key` is only used to spread a hot URL across tasks.
    """
    packed = pack_row(
        pages, id=col(key), url=coalesce(col(url).cast("string"), lit(""))
    )
    urls = materialize(packed.select("url").distinct())
    rule_rank = struct(
        "confidence", "support", array_join("antecedent", " ").alias("tokens")
    )
    rule_matches = _match_rules(
        urls.withColumn("tokens", url_tokens(col("url"))), mined_rules
    ).select("url", rule_rank.alias("mined"))
    all_matches = _find_matching_entries(urls, url_list).unionByName(
        rule_matches, allowMissingColumns=True
    )
    best_matches = materialize(
        all_matches.groupBy("url").agg(
            F.max("entry").alias("entry"), F.max("mined").alias("mined")
        )
    )
    return unpack_row(
        lookup(packed, best_matches, "url", spread_by=["id"]),
        {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "rule": col("entry.rule"),
            "verdict": expr(
                "coalesce(entry.verdict, if(mined IS NULL, 'allow', 'block'))"
            ),
            "mined_rule": col("mined.tokens"),
            "confidence": col("mined.confidence"),
        },
    )


def _find_matching_entries(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Pair each `url` with every list `entry` that matches it.

    Each URL is expanded into its host suffixes and then, for each listed suffix, into path prefixes of the lengths
    listed for that host. Both lookups are equi-joins, so a host can have any number of entries.
    """
    entries = url_list.dropna(subset=["host", "path", "verdict"]).groupBy(
        "host", "path"
    )
    entries = materialize(entries.agg(F.max("verdict").alias("verdict")))
    path_lengths = entries.groupBy("host").agg(
        collect_set(length("path")).alias("lengths")
    )
    max_labels = entries.agg(F.max(size(split("host", r"\.")))).first()[0] or 1

    host = url_host(col("url"))
    label_count = explode(
        sequence(lit(1), least(size(split(host, r"\.")), lit(max_labels)))
    )
    suffixes = urls.select("url", host.alias("whole"), label_count.alias("labels"))
    suffixes = suffixes.select(
        "url", expr("substring_index(whole, '.', -labels) AS host")
    )
    candidates = lookup(suffixes, path_lengths, "host", "inner").select(
        "url", "host", explode("lengths").alias("length")
    )
    candidates = candidates.select(
        "url", "host", left(url_path(col("url")), col("length")).alias("path")
    )
    rule = concat("host", "path")
    entry = struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    return lookup(candidates, entries, ["host", "path"], "inner").select(
        "url", entry.alias("entry")
    )


def mine_block_rules(
    labelled: DataFrame,
    config: MiningConfig = MiningConfig(),
    url: str = "url",
    blocked: str = "blocked",
) -> DataFrame:
    """Mine the minimal token itemsets that predict a block, as `antecedent`, `anchor`, `support` and `confidence`.

    Each distinct URL counts once, and is blocked if any of its rows is. Rows with a null URL or label are ignored.
    The result is empty if no URL is blocked. `anchor` is the rule's rarest token, used as its index key.
    """
    valid_rows = labelled.select(
        col(url).alias("url"), col(blocked).cast("boolean").alias("blocked")
    ).dropna()
    examples = valid_rows.groupBy("url").agg(F.max("blocked").alias("blocked"))
    examples = materialize(examples.withColumn("tokens", url_tokens(col("url"))))
    min_count = max(
        1,
        config.min_count,
        math.ceil(config.min_support * examples.filter("blocked").count()),
    )
    metrics = count_if("blocked").alias("support"), (
        count_if("blocked") / count("*")
    ).alias("confidence")

    occurrences = examples.select("url", "blocked", explode("tokens").alias("token"))
    frequent_tokens = materialize(
        occurrences.groupBy("token").agg(*metrics).filter(col("support") >= min_count)
    )
    is_confident = col("confidence") >= config.min_confidence
    # The first struct field is the token's URL count, so the minimum item of an itemset is its rarest token.
    item = struct(
        expr("bigint(round(support / confidence)) AS urls"),
        "token",
        is_confident.alias("decides"),
    )
    baskets = lookup(
        occurrences.filter("blocked"), frequent_tokens, "token", "inner"
    ).groupBy("url")
    baskets = materialize(
        baskets.agg(collect_list(item).alias("items")).select("items")
    )

    candidates = _itemsets_to_rules(
        _mine_frequent_itemsets(baskets, examples, min_count, config)
    ).drop("items")
    scored = (
        _match_rules(examples, candidates).groupBy("antecedent", "anchor").agg(*metrics)
    )
    rules = materialize(scored.filter((col("support") >= min_count) & is_confident))
    redundant = _match_rules(
        rules.select(col("antecedent").alias("tokens")), rules
    ).filter("size(antecedent) < size(tokens)")
    return rules.join(
        redundant.select(col("tokens").alias("antecedent")), "antecedent", "left_anti"
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, examples: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return candidate itemsets (`items`) of any length.

    The result includes every itemset that occurs in at least `min_count` baskets and could be a minimal rule.

    FP-growth enumerates all 2**n subsets of n co-occurring tokens, so wide baskets are mined level-wise instead.
    The support threshold is split between the two miners so that an itemset missed by both cannot reach
    `min_count`.
    """
    is_wide = size("items") > config.wide_tokens
    narrow = baskets.filter(~is_wide)
    wide = baskets.filter(is_wide)
    n_narrow, n_wide = baskets.agg(count_if(~is_wide), count_if(is_wide)).first()
    min_wide_count = min(n_wide, min_count // 2) + 1
    min_narrow_count = min_count - min_wide_count + 1

    candidates = (
        wide.select(explode("items").alias("item"))
        .filter("item.decides")
        .select(array("item").alias("items"))
    )
    if n_narrow >= min_narrow_count:
        itemsets = (
            FPGrowth(itemsCol="items", minSupport=(min_narrow_count - 0.5) / n_narrow)
            .fit(narrow)
            .freqItemsets
        )
        candidates = candidates.union(
            itemsets.select("items").filter(
                "size(items) = 1 OR NOT array_max(items.decides)"
            )
        )
    if n_wide >= min_wide_count:
        candidates = union_all(
            [
                candidates,
                *_mine_rules_levelwise(
                    wide, examples, min_wide_count, min_count, config
                ),
            ]
        )
    return candidates.select(sort_array("items").alias("items")).distinct()


def _mine_rules_levelwise(
    baskets: DataFrame,
    examples: DataFrame,
    min_baskets: int,
    min_count: int,
    config: MiningConfig,
) -> Iterator[DataFrame]:
    """Yield, level by level, the `items` of minimal multi-token rules that occur in at least `min_baskets` baskets.

    An itemset is extended while it is frequent, is not yet a rule, and each of its tokens excludes at least one
    allowed URL. A token that excludes none cannot form a minimal rule with the others, because the rule is at least
    as confident without it.
    """
    baskets = baskets.selectExpr(
        "filter(items, item -> NOT item.decides) AS basket", "items.token AS tokens"
    )
    candidates = baskets.select(explode("basket").alias("item")).select(
        array("item").alias("items")
    )
    metrics = count_if("blocked").alias("support"), count_if(~col("blocked")).alias(
        "allowed"
    )
    is_confident = (
        col("support") / (col("support") + col("allowed")) >= config.min_confidence
    )
    frontier = None
    while frontier is None or not frontier.isEmpty():
        frequent = (
            candidates.groupBy("items")
            .count()
            .filter(col("count") >= min_baskets)
            .select("items")
        )
        scored = (
            _match_rules(
                examples, _itemsets_to_rules(_prune_candidates(frequent, frontier))
            )
            .groupBy("items", "bound")
            .agg(*metrics)
        )
        scored = materialize(
            scored.filter(
                (col("support") >= min_count) & (col("allowed") < col("bound"))
            )
        )
        yield scored.filter(is_confident).select("items")
        frontier = scored.filter(~is_confident).select("items", "allowed")
        next_item = explode(
            expr("filter(basket, item -> item > element_at(items, -1))")
        )
        candidates = _match_rules(baskets, _itemsets_to_rules(frontier)).select(
            "items", next_item.alias("item")
        )
        candidates = candidates.selectExpr("items || array(item) AS items")


def _prune_candidates(
    candidates: DataFrame, previous_level: DataFrame | None
) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in `previous_level` (Apriori pruning).

    `bound` is the minimum `allowed` count among those subsets.
    """
    if previous_level is None:
        return candidates.selectExpr("items", "items[0].urls AS bound")
    subsets = explode(expr("transform(items, item -> array_remove(items, item))"))
    matched = lookup(
        candidates.select(col("items").alias("whole"), subsets.alias("items")),
        previous_level,
        "items",
        "inner",
    )
    subset_stats = matched.groupBy("whole").agg(
        count("*").alias("parts"), F.min("allowed").alias("bound")
    )
    return subset_stats.filter("parts = size(whole)").selectExpr(
        "whole AS items", "bound"
    )


def _itemsets_to_rules(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "*", "sort_array(items.token) AS antecedent", "array_min(items).token AS anchor"
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `antecedent` is a subset of its `tokens`, using an inverted anchor index."""
    index = materialize(
        rules.groupBy(col("anchor").alias("token")).agg(
            collect_list(struct("*")).alias("rules")
        )
    )
    hits = lookup(df.withColumn("token", explode("tokens")), index, "token", "inner")
    matching_rules = expr(
        "filter(rules, rule -> forall(rule.antecedent, needed -> array_contains(tokens, needed)))"
    )
    return hits.select(*df.columns, inline(matching_rules))
