"""URL allow/block filtering using only Spark SQL and MLlib.

Manual allowlist and blocklist rules take precedence. All other URLs are classified by association rules:
FP-growth mines the URL token sets associated with blocked pages, which are pruned by support and
confidence and then matched through an inverted index.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.errors import InvalidInput
from targetrank.llm.corpus import (
    deduplicate_by_key,
    extract_normalized_words,
    stage_to_storage,
)
from targetrank.operators.joins import broadcast_if_small, lookup, union_by_name
from targetrank.runtime import get_parallelism

# Captures the host, path and query of a URL.
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Upper bound on n, because FP-growth enumerates all 2^n subsets of a frequent itemset of n tokens.
MAX_SHARED_TOKENS = 12


def create_listed_rules(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame of manual rules from a mapping such as ``{"example.org/ads/": "block"}``."""
    entries = F.create_map(
        *(F.lit(text) for entry in verdicts.items() for text in entry)
    )
    return spark.range(0, 1, 1, 1).select(
        F.explode(entries.cast("map<string, string>")).alias("rule", "verdict")
    )


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return each ``(page_id, url)`` with its ``host``, ``path`` and any matching ``rule`` and ``verdict``.

    In each ``(rule, verdict)`` row, the rule is a host followed by a path prefix. It matches URLs on that
    host or its subdomains whose path starts with the prefix. The longest rule wins, and ties resolve to
    ``block``. A URL that is null or lacks ``://`` has an empty host and path. Rows with a null id are
    dropped and the rest are deduplicated by id.
    """
    pages = deduplicate_by_key(
        pages.selectExpr("bigint(page_id)", "string(url)"), "page_id", "url"
    )
    host = F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )
    parsed_urls = pages.select(
        "page_id", "url", host.alias("host"), _extract_url_part(2).alias("path")
    )
    with_verdicts = parsed_urls.join(
        _match_longest_prefix(parsed_urls, listed_rules), "page_id", "left"
    )
    return stage_to_storage(
        with_verdicts.select(*parsed_urls.columns, "listed.rule", "listed.verdict")
    )


def apply_mined_rules(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Fill in null ``verdict`` values in the output of :func:`apply_listed_rules`.

    A URL is blocked if it contains all tokens of a rule from :func:`mine_rules`; all others, including null
    URLs, are allowed. Adds the highest-confidence matching ``mined_rule`` and its ``confidence`` to every row.
    """
    best_matches = (
        _join_matching_rules(pages.select("page_id", _tokenize_url()), mined_rules)
        .groupBy("page_id")
        .agg(
            F.max(
                F.struct("confidence", F.array_join("tokens", " ").alias("rule"))
            ).alias("learned")
        )
    )
    return pages.join(best_matches, "page_id", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(learned IS NULL, 'allow', 'block')) AS verdict",
        "learned.rule AS mined_rule",
        "learned.confidence",
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_count: int = 5,
    min_confidence: float = 0.9,
    max_rule_tokens: int | None = None,
) -> DataFrame:
    """Mine all minimal token sets that predict a block from ``(url, blocked)`` rows.

    The blocked rows a rule matches must number at least ``min_count`` and make up at least ``min_support``
    of all rows. Rule length is unbounded unless ``max_rule_tokens`` is set. Returns ``tokens`` (rarest first),
    ``support`` (a row count) and ``confidence``. All tokens are used regardless of URL length. Null labels
    are ignored, a null URL has no tokens, and rows are not deduplicated.
    """
    max_rule_tokens = math.inf if max_rule_tokens is None else max_rule_tokens
    if max_rule_tokens < 1:
        raise InvalidInput("a rule needs at least one token")
    baskets = stage_to_storage(
        labelled_urls.selectExpr("string(url)", "bigint(boolean(blocked)) AS support")
        .filter("support IS NOT NULL")
        .select(
            F.monotonically_increasing_id().alias("row"),
            "support",
            F.lit(1).alias("rows"),
            _tokenize_url(),
        )
    )
    min_support_count = max(min_count, min_support * baskets.count(), 1)
    is_frequent = F.col("support") >= min_support_count
    is_confident = F.col("confidence") >= min_confidence
    occurrences = baskets.withColumn("token", F.explode("basket")).drop("basket")
    frequent_tokens = stage_to_storage(
        _compute_rule_stats(
            occurrences, ["token"], F.expr("bit_xor(xxhash64(row)) AS row_set")
        ).filter(is_frequent)
    )
    single_token_rules = frequent_tokens.filter(is_confident).select(
        F.array("token").alias("tokens"), "support", "confidence"
    )

    # A minimal multi-token rule contains neither a single-token rule nor two tokens that occur in exactly the same rows.
    # Keep one representative per group of equivalent tokens, so a repeated long URL costs no more than a short one.
    token_groups = stage_to_storage(
        frequent_tokens.filter(~is_confident)
        .groupBy("rows", "row_set")
        .agg(
            F.min("token").alias("token"),
            F.sort_array(F.collect_list("token")).alias("twins"),
        )
    )
    token_frequencies = broadcast_if_small(
        token_groups.selectExpr("token", "rows AS rarity")
    )
    pruned_baskets = stage_to_storage(
        occurrences.join(token_frequencies, "token", "left_semi")
        .groupBy("row", "support", "rows")
        .agg(F.sort_array(F.collect_list("token")).alias("basket"))
        .filter("size(basket) > 1")
    )
    candidate_rules = stage_to_storage(
        _mine_frequent_itemsets(
            pruned_baskets, min_support_count, min_confidence, max_rule_tokens
        )
        .select("items", F.explode("items").alias("token"))
        .join(token_frequencies, "token")
        .groupBy("items")
        .agg(
            F.sort_array(F.collect_list(F.struct("rarity", "token")))["token"].alias(
                "tokens"
            )
        )
        .select("tokens")
    )
    matches = _join_matching_rules(
        _compute_rule_stats(pruned_baskets, ["basket"]), candidate_rules
    )
    valid_rules = stage_to_storage(
        _compute_rule_stats(matches, ["tokens"]).filter(is_frequent & is_confident)
    )
    redundant_rules = (
        valid_rules.withColumn(
            "choice", F.expr("explode(sequence(1L, shiftleft(1L, size(tokens)) - 2))")
        )
        .withColumn(
            "part", F.expr("filter(tokens, (token, at) -> getbit(choice, at) = 1)")
        )
        .join(valid_rules.selectExpr("tokens AS part"), "part", "left_semi")
    )
    minimal_rules = valid_rules.join(redundant_rules, "tokens", "left_anti")
    return stage_to_storage(
        single_token_rules.unionByName(
            _expand_equivalent_tokens(minimal_rules, token_groups)
        )
    )


def _compute_rule_stats(
    df: DataFrame, key: list[str], *extra_aggs: Column
) -> DataFrame:
    counts = df.groupBy(key).agg(
        F.sum("support").alias("support"), F.sum("rows").alias("rows"), *extra_aggs
    )
    return counts.withColumn("confidence", F.col("support") / F.col("rows"))


def _mine_frequent_itemsets(
    baskets: DataFrame,
    min_support_count: float,
    min_confidence: float,
    max_rule_tokens: float,
) -> DataFrame:
    """Mine candidate sets of two or more ``items`` found in at least ``min_support_count`` blocked baskets.

    The candidates include every minimal rule. Each blocked URL is one transaction. If there are enough long
    baskets for FP-growth to enumerate exponentially many itemsets, they are first split into conditional
    baskets per next token, as FP-growth does internally. This allows label-based pruning that FP-growth cannot
    do: dropping tokens that already complete a rule with the ``prefix`` or occur in every row with that prefix.
    """
    baskets = baskets.withColumn("prefix", F.lit(""))
    is_frequent = F.col("support") >= min_support_count
    is_confident = F.col("confidence") >= min_confidence
    baskets_by_depth, completed_rules = [], []
    while len(baskets_by_depth) + 2 <= max_rule_tokens:
        # Each split multiplies the number of prefixes, so lower the basket size limit as depth increases.
        is_long = F.size("basket") > MAX_SHARED_TOKENS // (len(baskets_by_depth) + 1)
        prefixes_to_split = stage_to_storage(
            _compute_rule_stats(baskets.filter(is_long), ["prefix"]).filter(is_frequent)
        )
        baskets_by_depth.append(baskets.join(prefixes_to_split, "prefix", "left_anti"))
        if prefixes_to_split.isEmpty():
            break
        conditional_baskets = (
            baskets.join(prefixes_to_split, "prefix", "left_semi")
            .repartition(get_parallelism(baskets.sparkSession), "prefix", "row")
            .select("*", F.posexplode("basket"))
            .withColumn("prefix", F.expr("prefix || col || ' '"))
        )
        suffix_tokens = conditional_baskets.withColumn(
            "token", F.expr("explode(slice(basket, pos + 2, size(basket)))")
        ).drop("basket")
        extensions = stage_to_storage(
            _compute_rule_stats(suffix_tokens, ["prefix", "token"]).filter(is_frequent)
        )
        completed_rules.append(
            extensions.filter(is_confident).selectExpr(
                "array(prefix || token) AS items"
            )
        )
        informative_extensions = extensions.join(
            conditional_baskets.groupBy("prefix").count(), "prefix"
        ).filter("rows < count")
        baskets = stage_to_storage(
            suffix_tokens.join(
                informative_extensions.filter(~is_confident),
                ["prefix", "token"],
                "left_semi",
            )
            .groupBy("prefix", "row", "support", "rows")
            .agg(F.sort_array(F.collect_list("token")).alias("basket"))
            .filter("size(basket) > 1")
        )
    blocked_baskets = union_by_name([baskets.limit(0), *baskets_by_depth]).filter(
        "support > 0"
    )
    transactions = stage_to_storage(
        blocked_baskets.selectExpr(
            "transform(basket, token -> prefix || token) AS items"
        )
    )
    fp_growth = FPGrowth(
        minSupport=min(1.0, (min_support_count - 0.5) / max(1, transactions.count())),
        numPartitions=get_parallelism(baskets.sparkSession),
    )
    frequent_itemsets = fp_growth.fit(transactions).freqItemsets.filter(
        "size(items) > 1"
    )
    itemsets = union_by_name([frequent_itemsets, *completed_rules]).selectExpr(
        "array_distinct(split(array_join(items, ' '), ' ')) AS items"
    )
    return itemsets.filter(F.size("items") <= max_rule_tokens)


def _expand_equivalent_tokens(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into every combination of equivalent ``tokens``, one position at a time."""
    rules = stage_to_storage(rules.select("tokens", "support", "confidence"))
    multi_token_groups = token_groups.filter("size(twins) > 1").select("token", "twins")
    for position in range(rules.agg(F.max(F.size("tokens"))).first()[0] or 0):
        substitution_expr = f"transform(tokens, (own, at) -> if(at = {position}, coalesce(twin, own), own)) AS tokens"
        rules = (
            lookup(
                rules.withColumn("token", F.get("tokens", position)),
                multi_token_groups,
                ["token"],
            )
            .withColumn("twin", F.explode_outer("twins"))
            .selectExpr(substitution_expr, "support", "confidence")
        )
    return rules


def _join_matching_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules its ``basket`` satisfies, using each rule's rarest token as the join key."""
    inverted_index = broadcast_if_small(rules.withColumn("token", F.col("tokens")[0]))
    return (
        baskets.withColumn("token", F.explode_outer("basket"))
        .join(inverted_index, "token")
        .filter(F.forall("tokens", lambda token: F.array_contains("basket", token)))
    )


def _match_longest_prefix(parsed_urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return the longest matching rule per ``page_id`` in the ``listed`` struct column.

    Each URL is truncated only to the distinct path lengths of its domain's rules and then equi-joined,
    which avoids a pages-by-rules fan-out for domains with many rules.
    """
    rules = stage_to_storage(
        listed_rules.select("rule", "verdict")
        .dropna()
        .withColumn("domain", F.substring_index("rule", "/", 1))
        .withColumn("reach", F.length("rule") - F.length("domain"))
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domain_suffixes = F.array(
        *(
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    return (
        parsed_urls.withColumn("domain", F.explode(F.array_distinct(domain_suffixes)))
        .join(broadcast_if_small(rules.select("domain", "reach").distinct()), "domain")
        .selectExpr("page_id", "concat(domain, left(path, reach)) AS rule")
        .join(broadcast_if_small(rules), "rule")
        .groupBy("page_id")
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("listed"))
    )


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), URL_PARTS_PATTERN, group)


def _tokenize_url() -> Column:
    """Split ``url`` into distinct tokens, each prefixed with its URL part (host, path or query)."""

    def tokenize_part(group: int, part: str) -> Column:
        return F.transform(
            extract_normalized_words(_extract_url_part(group)),
            lambda word: F.concat(F.lit(f"{part}:"), word),
        )

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    ).alias("basket")
