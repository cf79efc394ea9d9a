"""Data quality rules, reports and model features for firewall flow records.

Cleaning runs in stages, each applied to the records that passed the previous one: blank, duplicate, incomplete,
invalid, inconsistent. Rules use whichever columns are available; only the endpoint columns are required.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from gaugeworks.functions.clock import utc_day
from gaugeworks.functions.network import in_private_network, ip_version, is_valid_port
from gaugeworks.functions.numeric import any_of
from gaugeworks.functions.text import quoted
from gaugeworks.operators.batches import repartition_if_small
from gaugeworks.operators.cleaning import (
    QualityRule,
    apply_rules,
    broken_rules,
    dedup_keep_first,
    is_blank,
    normalize_values,
)
from gaugeworks.operators.joins import (
    join_lookup,
    flag_possible_matches,
    materialize_lookup,
)
from gaugeworks.operators.quantiles import cap_outliers
from gaugeworks.workspace import write_intermediate

# Flow record columns, and the subsets used by each cleaning step.
FLOW_COLUMNS = (
    "type",
    "protocol",
    "sip",
    "sport",
    "dip",
    "dport",
    "state",
    "duration",
    "sent_data",
    "sent_pk",
    "rcvd_data",
    "rcvd_pk",
    "service",
    "reason",
    "tcp_flag",
    "in_zone",
    "out_zone",
)
FLOW_KEY = ("type", "protocol", "sip", "sport", "dip", "dport", "state", "duration")
ENDPOINT_COLUMNS = ("sip", "dip", "sport", "dport")
CRITICAL_COLUMNS = (
    "sip",
    "dip",
    "sport",
    "dport",
    "protocol",
    "sent_data",
    "rcvd_data",
    "duration",
)
COUNTER_COLUMNS = ("sent_data", "sent_pk", "rcvd_data", "rcvd_pk")
NUMERIC_COLUMNS = (*COUNTER_COLUMNS, "duration")
CAPPED_COLUMNS = ("sent_data", "rcvd_data", "duration")
CATEGORICAL_COLUMNS = ("service", "state", "reason", "tcp_flag", "in_zone", "out_zone")

# States in which the firewall blocks all traffic.
BLOCKED_STATES = ("DROP", "DENY", "RESET", "BLOCK", "REJECT")

UNKNOWN = "Unknown"

# Maps each derived feature to its required input columns.
MODEL_FEATURES = {
    "total_bytes": ("sent_data", "rcvd_data"),
    "total_packets": ("sent_pk", "rcvd_pk"),
    "bytes_per_packet": COUNTER_COLUMNS,
    "bytes_per_second": ("sent_data", "rcvd_data", "duration"),
    "is_private_to_private": ("sip", "dip"),
}

RULE_NAMES = (
    "incomplete",
    "bad_ip",
    "bad_port",
    "has_negative",
    "bytes_without_packets",
    "blocked_with_data",
)

_RAW_PREFIX = "raw_"

# Size of a Spark row holding a hash and an ID.
_HASH_ROW_BYTES = 24


def existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the column names in ``names`` that exist in ``df``."""
    return [name for name in names if name in df.columns]


def flow_rules(
    columns: Sequence[str], is_expected: Callable[[str], Column] | None = None
) -> list[QualityRule]:
    """Build the quality rules for the given columns, in stage order.

    When a table combines files with different schemas, ``is_expected`` indicates whether a row's source file
    has a column, so the row is not flagged as incomplete for a column missing from its source schema.
    """
    sent, sent_pk, rcvd, rcvd_pk, duration, state = (
        name if name in columns else "NULL" for name in (*NUMERIC_COLUMNS, "state")
    )
    null_checks = {name: isnull(name) for name in CRITICAL_COLUMNS if name in columns}
    if is_expected:
        null_checks = {
            name: is_null & is_expected(name) for name, is_null in null_checks.items()
        }
    has_negative = F.expr(
        f"{sent} < 0 OR {sent_pk} < 0 OR {rcvd} < 0 OR {rcvd_pk} < 0 OR {duration} < 0"
    )
    bytes_without_packets = F.expr(
        f"({sent_pk} = 0 AND {sent} > 0) OR ({rcvd_pk} = 0 AND {rcvd} > 0)"
    )
    blocked_with_data = F.expr(
        f"upper({state}) IN {BLOCKED_STATES} AND ({sent} > 0 OR {rcvd} > 0)"
    )
    return [
        QualityRule("incomplete", "incomplete", any_of(null_checks.values())),
        QualityRule(
            "bad_ip",
            "invalid",
            ip_version(col("sip")).isNull() | ip_version(col("dip")).isNull(),
        ),
        QualityRule(
            "bad_port",
            "invalid",
            ~(is_valid_port(col("sport")) & is_valid_port(col("dport"))),
        ),
        QualityRule("has_negative", "invalid", any_of([has_negative])),
        QualityRule(
            "bytes_without_packets", "inconsistent", any_of([bytes_without_packets])
        ),
        QualityRule("blocked_with_data", "inconsistent", any_of([blocked_with_data])),
    ]


def normalize_flows(
    raw: DataFrame,
    columns: Sequence[str] = FLOW_COLUMNS,
    ignored_columns: Sequence[str] = (),
) -> DataFrame:
    """Normalise ``columns`` and drop records that are blank in all of them, excluding ``ignored_columns``."""
    non_blank = raw.filter(
        ~is_blank(raw, [name for name in columns if name not in ignored_columns])
    )
    return normalize_values(repartition_if_small(non_blank, "row_id"), columns)


def judge_records(raw: DataFrame) -> DataFrame:
    """Normalise and validate each record, adding rule flags, ``stage`` and the raw values as ``raw_<name>``."""
    records = repartition_if_small(raw, "row_id").selectExpr(
        "*", *(f"{name} AS {_RAW_PREFIX}{name}" for name in FLOW_COLUMNS)
    )
    rules = [
        QualityRule(
            "blank",
            "blank",
            is_blank(records, [_RAW_PREFIX + name for name in FLOW_COLUMNS]),
        )
    ]
    return apply_rules(
        normalize_values(records, FLOW_COLUMNS), rules + flow_rules(raw.columns)
    ).drop("blank")


def raw_values(columns: Sequence[str]) -> list[Column]:
    """Return expressions selecting the original values of ``columns`` from :func:`judge_records` output."""
    return [
        col(_RAW_PREFIX + name if name in FLOW_COLUMNS else quoted(name)).alias(name)
        for name in columns
    ]


def deduplicate_and_validate(normalized: DataFrame) -> DataFrame:
    """Return the first record of each flow with ``n_members``, rule flags and ``stage``.

    Deduplication runs before validation, so an invalid first record is kept over a valid later one.
    """
    deduplicated = dedup_keep_first(
        normalized,
        existing_columns(normalized, FLOW_KEY),
        "row_id",
        n_members=count("*"),
    )
    return apply_rules(deduplicated, flow_rules(normalized.columns))


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Keep the records that pass every rule and drop the validation metadata columns."""
    raw_columns = (_RAW_PREFIX + name for name in FLOW_COLUMNS)
    return validated.filter("stage IS NULL").drop(
        "stage", "n_members", *RULE_NAMES, *raw_columns
    )


def clip_flows(validated: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the valid records with byte and duration outliers capped, and a ``clipped`` flag."""
    return cap_outliers(
        filter_valid_records(validated),
        existing_columns(validated, CAPPED_COLUMNS),
        by=by,
    )


def with_model_features(flows: DataFrame) -> DataFrame:
    """Add totals, rates and the private-to-private flag to clean flows, where the required columns exist."""
    total_bytes = "(double(sent_data) + rcvd_data)"
    total_packets = "try_add(sent_pk, rcvd_pk)"
    is_internal = in_private_network(col("sip")) & in_private_network(col("dip"))
    features = {
        "total_bytes": F.expr(total_bytes),
        "total_packets": F.expr(total_packets),
        "bytes_per_packet": F.expr(
            f"IF({total_packets} > 0, {total_bytes} / {total_packets}, 0)"
        ),
        "bytes_per_second": F.expr(f"IF(duration > 0, {total_bytes} / duration, 0)"),
        "is_private_to_private": is_internal.cast("int"),
    }
    available_features = [
        name
        for name, required in MODEL_FEATURES.items()
        if set(required) <= set(flows.columns)
    ]
    return flows.withColumns({name: features[name] for name in available_features})


def build_model_table(flows: DataFrame) -> DataFrame:
    """Prepare clean flows for modelling by adding derived features and filling null categorical values."""
    return with_model_features(flows).withColumns(
        {
            name: F.expr(f"coalesce(string({name}), '{UNKNOWN}')")
            for name in existing_columns(flows, CATEGORICAL_COLUMNS)
        }
    )


def _aggregate_metrics(df: DataFrame, **metric_exprs: str) -> DataFrame:
    totals = df.selectExpr(
        *(
            f"coalesce({expr}, 0) AS {quoted(name)}"
            for name, expr in metric_exprs.items()
        )
    )
    return totals.unpivot([], None, "metric", "n")


def quality_report(
    raw: DataFrame, validated: DataFrame, clipped: DataFrame, protocol_copy: str | None
) -> DataFrame:
    """Count rows and violations per stage as ``metric``/``n``; ``protocol_copy`` names the second protocol column."""
    load_metrics = _aggregate_metrics(
        raw,
        loaded="count(*)",
        protocol_matches=(
            f"count_if(protocol = {quoted(protocol_copy)})"
            if protocol_copy
            else "count(NULL)"
        ),
    )
    stage_metrics = _aggregate_metrics(
        validated,
        nonblank="sum(n_members)",
        duplicate_members="sum(n_members) FILTER (WHERE n_members > 1)",
        unique="count(*)",
        incomplete="count_if(incomplete)",
        bad_ip="count_if(bad_ip AND NOT incomplete)",
        bad_port="count_if(bad_port AND NOT incomplete)",
        has_negative="count_if(has_negative AND NOT incomplete)",
        valid="count_if(stage IS NULL OR stage = 'inconsistent')",
        inconsistent="count_if(stage = 'inconsistent')",
        clean="count_if(stage IS NULL)",
    )
    return load_metrics.union(stage_metrics).union(
        _aggregate_metrics(clipped, above_cap="count_if(clipped)")
    )


def _find_rejection_candidates(raw: DataFrame) -> DataFrame:
    """Return the records that fail a rule or are possible duplicates based on their key hash.

    For duplicate hashes, ``_first_of_hash`` is the lowest ``row_id`` and ``_flow`` is the record's normalised key.
    """
    key_hash = xxhash64(*FLOW_KEY).alias("_key_hash")
    duplicate_hashes = (
        normalize_flows(raw)
        .groupBy(key_hash)
        .agg(F.min("row_id").alias("_first_of_hash"), count("*").alias("n_members"))
        .filter("n_members > 1")
        .drop("n_members")
    )
    duplicate_hashes, can_broadcast = materialize_lookup(
        duplicate_hashes, str(_HASH_ROW_BYTES)
    )
    validated = judge_records(raw).select("*", key_hash)
    if not can_broadcast:
        # The join will shuffle, so first filter out the valid records that are known to be unique.
        flagged = flag_possible_matches(
            validated, duplicate_hashes, "_key_hash", "_may_match"
        )
        unused_columns = (name for name in FLOW_COLUMNS if name not in FLOW_KEY)
        validated = write_intermediate(
            flagged.filter("_may_match OR stage IS NOT NULL").drop(
                "_may_match", *unused_columns
            ),
            "sifted-flows",
        )
    validated = join_lookup(validated, duplicate_hashes, ["_key_hash"], "left")
    is_possible_duplicate = F.expr(
        "_first_of_hash IS NOT NULL AND stage IS DISTINCT FROM 'blank'"
    )
    reported_rules = [
        rule for rule in flow_rules(raw.columns) if rule.stage != "incomplete"
    ]
    return validated.filter(isnotnull("stage") | is_possible_duplicate).select(
        *raw_values(raw.columns),
        "stage",
        broken_rules(reported_rules).alias("broken_rules"),
        when(is_possible_duplicate, col("_first_of_hash")).alias("_first_of_hash"),
        when(is_possible_duplicate, struct(*FLOW_KEY)).alias("_flow"),
    )


def rejected_records(raw: DataFrame) -> DataFrame:
    """Return every rejected record with its raw values, ``stage``, ``broken_rules`` and ``kept_row_id``.

    For unique flows, only the key hash is shuffled. Full keys are compared only for duplicate hashes.
    """
    candidates = write_intermediate(_find_rejection_candidates(raw), "suspect-flows")
    # On a hash collision, each distinct flow keeps its own first record.
    collisions = (
        candidates.filter("_first_of_hash IS NOT NULL")
        .groupBy("_first_of_hash", "_flow")
        .agg(F.min("row_id").alias("_first_of_flow"))
        .filter("_first_of_flow > _first_of_hash")
    )
    first_row_id = coalesce("_first_of_flow", "_first_of_hash")
    is_duplicate = col("row_id") > first_row_id
    resolved = join_lookup(candidates, collisions, ["_first_of_hash", "_flow"], "left")
    return resolved.filter(is_duplicate | isnotnull("stage")).select(
        *map(quoted, raw.columns),
        when(is_duplicate, "duplicate").otherwise(col("stage")).alias("stage"),
        when(is_duplicate, None).otherwise(col("broken_rules")).alias("broken_rules"),
        when(is_duplicate, first_row_id).alias("kept_row_id"),
    )


def quality_by_source(validated: DataFrame) -> DataFrame:
    """Count records per source address and cleaning stage from :func:`deduplicate_and_validate` output."""
    source_counts = validated.groupBy(coalesce("sip", lit(UNKNOWN)).alias("sip")).agg(
        F.expr("sum(n_members) AS n_records"),
        F.expr("sum(n_members - 1) AS n_duplicate"),
        *(
            F.expr(f"count_if(stage = '{s}') AS n_{s}")
            for s in ("incomplete", "invalid", "inconsistent")
        ),
        F.expr("count_if(stage IS NULL) AS n_clean"),
    )
    return source_counts.withColumn("clean_share", F.expr("n_clean / n_records"))


def zone_traffic(model_table: DataFrame) -> DataFrame:
    """Aggregate traffic volumes and mean rates by zone pair, service and private-to-private flag."""
    return model_table.groupBy(
        "in_zone", "out_zone", "service", "is_private_to_private"
    ).agg(
        F.expr("count(*) AS n_flows"),
        F.expr("count(DISTINCT sip) AS n_sources"),
        F.expr("sum(total_bytes) AS total_bytes"),
        F.expr("try_sum(coalesce(total_packets, 0)) AS total_packets"),
        F.expr("avg(bytes_per_packet) AS mean_bytes_per_packet"),
        F.expr("avg(bytes_per_second) AS mean_bytes_per_second"),
    )


def address_catalog(raw: DataFrame) -> DataFrame:
    """Parse each distinct source or destination address once and return its count, IP version and private flag."""
    addresses = normalize_values(
        raw.selectExpr("explode(array(sip, dip)) AS address"), ["address"]
    )
    address_counts = addresses.groupBy("address").agg(F.expr("count(*) AS n_uses"))
    parsed = address_counts.filter("address IS NOT NULL").withColumn(
        "ip_version", ip_version(col("address"))
    )
    return parsed.withColumn(
        "is_private", isnotnull("ip_version") & in_private_network(col("address"))
    )


def uniqueness_estimates(normalized: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct flow and address counts per UTC load date, plus an overall 'all' row.

    The overall row merges the daily HyperLogLog sketches, so the log is read once. The standard error is
    1.04 / sqrt(2 ** precision), 0.6% by default.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    flow_hash = f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in FLOW_KEY)})"
    hash_exprs = {
        "n_flows": flow_hash,
        "n_sources": "xxhash64(sip)",
        "n_destinations": "xxhash64(dip)",
    }
    skip_conditions = {
        "n_flows": "false",
        "n_sources": "sip IS NULL",
        "n_destinations": "dip IS NULL",
    }
    daily_sketches = normalized.groupBy(utc_day("loaded_at").alias("load_day")).agg(
        F.expr("count(*) AS n_records"),
        *(
            F.expr(
                f"hll_sketch_agg(IF({skip_conditions[name]}, NULL, {hash_expr}), {precision}) AS {name}"
            )
            for name, hash_expr in hash_exprs.items()
        ),
    )
    overall = daily_sketches.selectExpr(
        "'all' AS load_day",
        "coalesce(sum(n_records), 0) AS n_records",
        *(f"hll_union_agg({name}) AS {name}" for name in hash_exprs),
    )
    sketches = daily_sketches.withColumn("load_day", F.expr("string(load_day)")).union(
        overall
    )
    return sketches.selectExpr(
        "load_day",
        "n_records",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in hash_exprs),
    )
