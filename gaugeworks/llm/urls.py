"""URL filtering with allow and block rules on host suffixes and path prefixes, using Spark expressions and equi-joins.

Each URL is expanded into all ``host suffix + path prefix`` candidates that could match a rule. Candidates are joined
to rules on the first four bytes of their SHA-256 hash, and matches are verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from gaugeworks.llm.words import lower_ascii
from gaugeworks.operators.joins import join_lookup, unique_column_name
from gaugeworks.workspace import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)``. Read long lists from files instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _digest(host: Column, path: Column) -> Column:
    # Hosts cannot contain "?", so distinct (host, path) pairs never concatenate to the same string.
    return sha2(concat_ws("?", host, path), 256)


def _hash_prefix(digest: Column, hash_digits: int) -> Column:
    return conv(substring(digest, 1, hash_digits), 16, 10).cast("long")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(
        col("verdict").isin("allow", "block") & (col("host") != "")
    ).select(
        "verdict",
        lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )


def _rules_by_hash_prefix(rules: DataFrame, hash_digits: int) -> DataFrame:
    """Group rules by hash prefix into structs that sort by precedence: length, then 'block' after 'allow'."""
    rule = concat("host", "path")
    digest = _digest(col("host"), col("path"))
    entry = struct(
        F.length(rule).alias("length"),
        "verdict",
        rule.alias("rule"),
        digest.alias("digest"),
    )
    return rules.groupBy(_hash_prefix(digest, hash_digits).alias("hash_prefix")).agg(
        collect_set(entry).alias("rules")
    )


def _rule_shapes(rules: DataFrame) -> list[Column]:
    """Return the rules' distinct host label counts, path lengths, and lengths of paths with no trailing slash."""
    shapes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()
    return [lit(sorted(values)).cast("array<int>") for values in shapes]


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", hash_digits: int = 8
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns, and can be any size. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, and ties
    resolve to block. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with a missing host
    or unknown verdict are ignored, null paths are treated as empty, and rules are deduplicated.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated; the number of
    candidates is bounded by the combinations of host label count and path length in the rules. Each row of ``pages``
    produces exactly one output row, including duplicates, and empty input produces empty output. Other columns are
    preserved, but any that share a name with an output column are overwritten.
    """
    rules = materialize(_normalize_rules(rules))
    label_counts, path_lengths, partial_path_lengths = _rule_shapes(rules)

    def get_path_prefixes(path: Column) -> Column:
        def is_candidate_length(length: Column) -> Column:
            is_valid_end = (substring(path, length, 1) == "/") | array_contains(
                partial_path_lengths, length
            )
            return (length <= F.length(path)) & is_valid_end

        return transform(
            F.filter(path_lengths, is_candidate_length),
            lambda length: left(path, length),
        )

    def get_host_suffixes(host: Column) -> Column:
        return transform(
            label_counts,
            lambda n_labels: call_function(
                "substring_index", host, lit("."), -n_labels
            ),
        )

    # URLs with the same longest candidate share a verdict, so deduplicate on it to expand a hot site only once.
    host_key = unique_column_name(pages, "_site")
    path_key = unique_column_name(pages, "_folder")
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.drop("rule", "verdict").withColumns(
        {"host": lower_ascii(host), "path": path}
    )
    parsed = parsed.withColumn(
        host_key, try_element_at(get_host_suffixes(col("host")), lit(-1))
    )
    parsed = parsed.withColumn(
        path_key, try_element_at(get_path_prefixes(col("path")), lit(-1))
    )

    candidates = (
        parsed.select(host_key, path_key)
        .distinct()
        .withColumn("suffix", explode(array_distinct(get_host_suffixes(col(host_key)))))
        .withColumn("prefix", explode(get_path_prefixes(col(path_key))))
        .select(
            host_key, path_key, _digest(col("suffix"), col("prefix")).alias("digest")
        )
        .withColumn("hash_prefix", _hash_prefix(col("digest"), hash_digits))
    )
    matching_rules = F.filter("rules", lambda rule: rule.digest == col("digest"))
    best_matches = (
        join_lookup(
            candidates, _rules_by_hash_prefix(rules, hash_digits), ["hash_prefix"]
        )
        .select(host_key, path_key, explode(matching_rules).alias("fit"))
        .groupBy(host_key, path_key)
        .agg(F.max("fit").alias("fit"))
        .select(host_key, path_key, "fit.rule", "fit.verdict")
    )
    pages_with_rules = join_lookup(
        parsed, best_matches, [host_key, path_key], "left"
    ).drop(host_key, path_key)
    return pages_with_rules.withColumn("verdict", coalesce("verdict", lit(default)))
