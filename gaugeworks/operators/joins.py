"""Lookup joins that handle any key cardinality and data skew."""

import weakref
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from gaugeworks.functions.text import quoted
from gaugeworks.workspace import (
    get_broadcast_threshold_bytes,
    get_skew_threshold_rows,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Caps the number of salt buckets for a hot key at this multiple of the shuffle partition count.
_PIECES_PER_TASK = 4

# The Bloom filter is stored as a table of indexed 64-bit words; each ID sets this many bits in one word.
_BITS_PER_ID = 3
_WORD_BYTES = 16

_measured_bytes: weakref.WeakKeyDictionary[DataFrame, int] = weakref.WeakKeyDictionary()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {
        key: unique_column_name(left, f"_right_{position}")
        for position, key in enumerate(keys)
    }
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two potentially large DataFrames on keys that are not skewed.

    Spark cannot estimate sizes through decoders and checkpoints, so the merge hint prevents an automatic broadcast.
    """
    return _null_safe_join(left, right.hint("merge"), keys, how)


def broadcast_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a broadcast ``lookup``. The caller must ensure that it is small enough to broadcast."""
    return _null_safe_join(rows, broadcast(lookup), keys, how)


def materialize_lookup(
    lookup: DataFrame, row_bytes: str = "octet_length(to_json(struct(*)))"
) -> tuple[DataFrame, bool]:
    """Return the materialised lookup and whether its measured size is within the broadcast threshold."""
    if lookup not in _measured_bytes:
        lookup, size_bytes = materialize_with_metrics(lookup, expr(f"sum({row_bytes})"))
        _measured_bytes[lookup] = size_bytes
    return lookup, _measured_bytes[lookup] <= get_broadcast_threshold_bytes(
        lookup.sparkSession
    )


def _constant(value: object) -> Column:
    if isinstance(value, Row | list):
        return (struct if isinstance(value, Row) else array)(*map(_constant, value))
    return lit(value)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose keys may be arbitrarily skewed, to a ``lookup`` with one or a few rows per key.

    The lookup is materialised once and measured. If it is small it is broadcast and ``rows`` are not shuffled.
    Otherwise both sides are shuffled, with hot keys salted. Without keys, its single row is added as literals.
    """
    if not keys:
        lookup_row = lookup.first()
        return rows.withColumns(
            {
                f.name: _constant(lookup_row[f.name] if lookup_row else None).cast(
                    f.dataType
                )
                for f in lookup.schema
            }
        )
    lookup, can_broadcast = materialize_lookup(lookup)
    if not can_broadcast:
        return _salted_join(rows, lookup, keys, how)
    return broadcast_join(
        rows,
        lookup.coalesce(rows.sparkSession.sparkContext.defaultParallelism),
        keys,
        how,
    )


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with each hot key salted in proportion to its row count, replicating its lookup rows for each salt.

    At most ``max_salts`` keys can each exceed ``1 / max_salts`` of the rows, which bounds the hot key broadcast.
    """
    skew_threshold = get_skew_threshold_rows(rows.sparkSession)
    max_salts = _PIECES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    hot_key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(f"_rows > {skew_threshold}")
        .orderBy(desc("_rows"))
    )
    salt_col = unique_column_name(rows, "_salt")
    n_salts_col = unique_column_name(rows, "_salts")
    hot_keys = materialize(
        hot_key_counts.limit(max_salts).selectExpr(
            *keys,
            f"least(ceil(_rows / {skew_threshold}), {max_salts}) AS {n_salts_col}",
        )
    )
    n_salts = coalesce(n_salts_col, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            broadcast_join(df, hot_keys, keys, "left")
            .withColumn(salt_col, salt)
            .drop(n_salts_col)
        )

    # Hash the partition ID to spread identical rows. Unlike a random number, it is stable across task retries.
    scalar_columns = [
        quoted(field.name)
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
    ]
    salted_rows = add_salt(
        rows,
        when(
            n_salts > 1, pmod(xxhash64(spark_partition_id(), *scalar_columns), n_salts)
        ),
    )
    replicated_lookup = add_salt(
        lookup, explode_outer(when(n_salts > 1, sequence(lit(0), n_salts - 1)))
    )
    return shuffle_join(salted_rows, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


def flag_possible_matches(
    rows: DataFrame, lookup: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a ``name`` flag for IDs that may be in the lookup, using a Bloom filter sized to the broadcast threshold."""
    n_words = max(get_broadcast_threshold_bytes(rows.sparkSession) // _WORD_BYTES, 1)
    word_hash, *bit_hashes = (
        xxhash64(col(key).cast("long"), lit(seed)) for seed in range(1 + _BITS_PER_ID)
    )
    word_index = pmod(word_hash, lit(n_words))
    bits = (
        call_function("shiftleft", lit(1).cast("long"), pmod(bit_hash, lit(64)))
        for bit_hash in bit_hashes
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    index_col = unique_column_name(rows, "_word_no")
    bits_col = unique_column_name(rows, "_set_bits")
    bloom_filter = materialize(
        lookup.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col(index_col), "left")
    return probed.withColumn(
        name, col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    ).drop(index_col, bits_col)


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the lookup."""
    may_match_col = unique_column_name(rows, "_passes")
    flagged = flag_possible_matches(rows, lookup, key, may_match_col)
    return flagged.filter(col(may_match_col)).drop(may_match_col), flagged.filter(
        ~col(may_match_col)
    ).drop(may_match_col)


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`join_lookup` on an integer ID, minimising the shuffle of wide ``rows`` that mostly have no match.

    If the lookup is too large to broadcast, a Bloom filter of its IDs is broadcast instead, and rows that
    fail the filter bypass the join. Results are exact at any size. By default the false positive rate is
    10% at 25 million IDs and increases beyond that.
    """
    lookup, can_broadcast = materialize_lookup(lookup)
    if can_broadcast:
        return join_lookup(rows, lookup, [key], how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, key)
    joined = join_lookup(candidates, lookup, [key], how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def filter_by_entities(
    rows: DataFrame, entities: DataFrame, keep: bool = True
) -> DataFrame:
    """Keep the rows that match ``entities`` (semi join), or exclude them if ``keep=False`` (anti join)."""
    return join_lookup(
        rows,
        entities.distinct(),
        entities.columns,
        "left_semi" if keep else "left_anti",
    )
