"""Tool lifetimes, remaining useful life (RUL) and wear, derived from the manifest of machining runs.

A tool's age is its cumulative cutting time ``c``. Its last run marks its end of life, regardless of wear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from gaugeworks.functions.numeric import finite_or_null, is_finite, ratio_or_zero
from gaugeworks.operators.cleaning import conform_schema, drop_duplicate_rows
from gaugeworks.operators.joins import join_lookup
from gaugeworks.operators.quantiles import quantiles
from gaugeworks.operators.ranking import with_rank
from gaugeworks.operators.splits import split_by_entity
from gaugeworks.workspace import materialize

# Maps each manifest header to its internal column name and type.
MANIFEST_COLUMNS = {
    "filename": ("filename", "string"),
    "machine": ("m", "bigint"),
    "tool": ("t", "bigint"),
    "run": ("r", "int"),
    "cumulated_tool_contact_time": ("c", "double"),
    "wear": ("vb", "double"),
}

# The flank wear, in micrometres, at which a tool counts as worn out.
WEAR_LIMIT = 150.0

RUN_ORDER = ("c", "filename")


def filter_valid_runs(manifest: DataFrame) -> DataFrame:
    """Return deduplicated runs that have a machine, a tool and a finite cutting time, adding ``tool_key``.

    Supports batch and streaming input.
    """
    conformed = conform_schema(manifest, MANIFEST_COLUMNS)
    valid_runs = conformed.filter(
        expr("m IS NOT NULL AND t IS NOT NULL") & is_finite("c")
    )
    deduplicated = drop_duplicate_rows(
        valid_runs.withColumn("vb", finite_or_null("vb")), "filename"
    )
    return deduplicated.withColumn("tool_key", expr("concat(m, '_', t)"))


def tool_lifetimes(runs: DataFrame) -> DataFrame:
    """Return one row per tool with ``n_runs``, its final cumulative cutting time ``last_c``, and ``lifetime``."""
    return runs.groupBy("tool_key").agg(
        count("*").alias("n_runs"),
        F.max("c").alias("last_c"),
        expr("max(c) - min(c) AS lifetime"),
    )


def with_tool_index(tools: DataFrame) -> DataFrame:
    """Add a zero-based ``tool_index`` in lexicographic order of ``tool_key``."""
    ranked = with_rank(materialize(tools), ["tool_key"], name="tool_index")
    return ranked.withColumn("tool_index", expr("tool_index - 1")).drop(
        "tool_index_total"
    )


def split_tools(runs: DataFrame, seed: int = 42) -> DataFrame:
    """Split tools into train and test sets, holding out a quarter of each lifetime tertile as 'test'."""
    return split_by_entity(
        materialize(tool_lifetimes(runs)), "tool_key", "lifetime", seed=seed
    )


def with_remaining_life(runs: DataFrame, tools: DataFrame) -> DataFrame:
    """Join runs to their tools and add ``rul`` and ``rul_share`` (RUL as a fraction of the lifetime)."""
    labelled = join_lookup(runs, tools, ["tool_key"]).withColumn(
        "rul", expr("last_c - c")
    )
    return labelled.withColumn("rul_share", ratio_or_zero("rul", "lifetime"))


def with_step_no(runs: DataFrame) -> DataFrame:
    """Add ``step_no``, numbering each tool's runs chronologically from 1."""
    return with_rank(runs, RUN_ORDER, ["tool_key"], "step_no").drop("step_no_total")


def wear_curves(runs: DataFrame, wear_limit: float = WEAR_LIMIT) -> DataFrame:
    """Return each tool's wear by ``step_no``, flagging runs at or above the wear limit."""
    return with_step_no(runs).selectExpr(
        "tool_key",
        "step_no",
        "filename",
        "c",
        "vb",
        f"coalesce(vb >= {wear_limit}D, false) AS over_limit",
    )


def profile_runs(manifest: DataFrame) -> DataFrame:
    """Return a one-row summary of the manifest's row, run, tool and machine counts and its RUL range."""
    tools = (
        filter_valid_runs(manifest)
        .groupBy("m", "t")
        .agg(count("*").alias("n_runs"), expr("max(c) - min(c) AS lifetime"))
    )
    profile = tools.selectExpr(
        "coalesce(sum(n_runs), 0) AS n_runs",
        "count(*) AS n_tools",
        "count(DISTINCT m) AS n_machines",
        "count(DISTINCT t) AS n_tool_numbers",
        # RUL is always zero at a tool's last run.
        "min(0D) AS min_rul",
        "max(lifetime) AS max_rul",
    )
    return profile.select(manifest.agg(count("*")).scalar().alias("n_rows"), "*")


def describe_lifetimes(tools: DataFrame) -> DataFrame:
    """Summarize tool lifetimes in one row: count, mean, sample standard deviation, min, max and exact quartiles."""
    tools = materialize(tools)
    basic_stats = tools.selectExpr(
        "count(*) AS n_tools",
        "avg(lifetime) AS mean_life",
        "stddev_samp(lifetime) AS std_life",
        "min(lifetime) AS min_life",
        "max(lifetime) AS max_life",
    )
    levels = {"q25_life": 0.25, "median_life": 0.5, "q75_life": 0.75}
    summary = join_lookup(basic_stats, quantiles(tools, "lifetime", levels), ())
    return summary.select(
        "n_tools", "mean_life", "std_life", "min_life", *levels, "max_life"
    )


def wear_status(runs: DataFrame, wear_limit: float = WEAR_LIMIT) -> DataFrame:
    """Return each tool's latest run, latest measured wear, and cutting time when it first reached the wear limit.

    Supports batch and streaming input.
    """
    tools = runs.groupBy("m", "t").agg(
        count("*").alias("n_runs"),
        expr("max(struct(c, filename)) AS latest"),
        expr("max(IF(vb IS NULL, NULL, struct(c, filename, vb))) AS measured"),
        expr(f"min(IF(vb >= {wear_limit}D, c, NULL)) AS limit_c"),
    )
    return tools.selectExpr(
        "m AS machine",
        "t AS tool",
        "n_runs",
        "latest.filename AS last_filename",
        "latest.c AS last_c",
        "measured.vb AS last_wear",
        "limit_c",
    )
