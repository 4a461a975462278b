"""Allow or block pages by host and path rules, using only built-in SQL functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from stationflow.cluster import materialize
from stationflow.llm.bloom_cascade import BloomCascade
from stationflow.llm.corpus import ascii_lower, skew_join

# The cascade is embedded in the query plan. This limit caps its size at about 12 MB.
MAX_CASCADE_RULES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def _rule_keys(rules: DataFrame) -> DataFrame:
    host = ascii_lower(col("host"))
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    valid_rules = rules.filter((host != "") & col("verdict").isin("allow", "block"))
    return valid_rules.groupBy(concat(host, path).alias("key")).agg(
        F.max(size(split(host, r"\."))).alias("n_labels"),
        F.max(length(path)).alias("n_chars"),
        bool_or(col("verdict") == "block").alias("blocks"),
    )


def _page_keys(rules: DataFrame) -> Column:
    """Build a page's lookup keys, one per distinct (host label count, path length) in ``rules``."""
    key_lengths = rules.select("n_labels", "n_chars").distinct().collect()
    keys = [
        concat(substring_index("host", ".", -n_labels), substring("path", 1, n_chars))
        for n_labels, n_chars in sorted(key_lengths)
    ]
    return array(*keys).cast("array<string>")


def _precedence(key: Column) -> Column:
    host = substring_index(key, "/", 1)
    return struct(
        length(key).alias("whole"), length(host).alias("host"), key.alias("key")
    )


def _match_by_cascade(pages: DataFrame, rules: DataFrame) -> DataFrame:
    rule_filter = BloomCascade.build(rules, pages.select(explode("keys").alias("key")))
    block_filter = BloomCascade.build(rules.filter("blocks"), rules)
    longest_match = array_max(
        transform(F.filter("keys", rule_filter.contains), _precedence)
    )["key"]
    return pages.withColumn("rule", longest_match).withColumn(
        "blocks", block_filter.contains(col("rule"))
    )


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    indexed_pages = materialize(pages.withColumn("row", monotonically_increasing_id()))
    exploded_df = indexed_pages.withColumn("key", explode_outer("keys")).drop("keys")
    ranked_rule = struct(_precedence(col("key")).alias("by"), "blocks")
    matched_rule = when(isnotnull("blocks"), ranked_rule)
    return (
        skew_join(exploded_df, rules.select("key", "blocks"), "key", ["row"])
        .groupBy("row", "page_id", "host", "path")
        .agg(F.max(matched_rule).alias("best"))
        .withColumns({"rule": col("best.by.key"), "blocks": col("best.blocks")})
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    max_cascade_rules: int = MAX_CASCADE_RULES,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each page (``page_id``, ``url``).

    A rule (``host``, ``path``, ``verdict`` of allow or block) matches its host and all subdomains
    by path prefix; a null path matches every page on those hosts. The longest rule takes
    precedence, with ties broken by the longer host. A rule listed with both verdicts blocks. Rules
    without a host or a valid verdict are ignored. Unmatched pages get the verdict ``unlisted``. A
    null URL or one without ``://`` has an empty host and path. Duplicate rows and rows with a null
    id are classified like any other.

    Rules are looked up in a Bloom filter cascade built over all lookup keys of these pages, so
    pages are neither joined nor shuffled and host skew adds no cost. With more than
    ``max_cascade_rules`` rules, a salted join is used instead and gives the same result.
    """
    rules = materialize(_rule_keys(rules))
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    ).withColumn("keys", _page_keys(rules))
    match = _match_by_cascade if rules.count() <= max_cascade_rules else _match_by_join
    verdict = (
        when(isnull("rule"), unlisted).when(col("blocks"), "block").otherwise("allow")
    )
    return match(parsed_df, rules).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )
