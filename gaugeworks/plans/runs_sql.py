"""DuckDB SQL for the run manifest queries."""

_RUNS = """
WITH runs AS (
    SELECT DISTINCT filename, machine || '_' || tool AS tool_key, machine AS m, tool AS t, run AS r,
        cumulated_tool_contact_time AS c, CASE WHEN isfinite(wear) THEN wear END AS vb
    FROM milling_runs WHERE machine IS NOT NULL AND tool IS NOT NULL AND isfinite(cumulated_tool_contact_time)
), labelled AS (
    SELECT *, dense_rank() OVER (ORDER BY tool_key) - 1 AS tool_index,
        row_number() OVER (PARTITION BY tool_key ORDER BY c, filename) AS step_no,
        max(c) OVER tool - c AS rul, max(c) OVER tool - min(c) OVER tool AS lifetime,
        if(lifetime > 0, rul / lifetime, 0) AS rul_share
    FROM runs WINDOW tool AS (PARTITION BY tool_key)
)
"""

REMAINING_LIFE = f"""{_RUNS}
SELECT filename, tool_key, tool_index, m, t, r, c, vb, rul, lifetime, rul_share FROM labelled
"""

MANIFEST_PROFILE = f"""{_RUNS}
SELECT (SELECT count(*) FROM milling_runs) AS n_rows, count(*) AS n_runs, count(DISTINCT tool_key) AS n_tools,
    count(DISTINCT m) AS n_machines, count(DISTINCT t) AS n_tool_numbers, min(rul) AS min_rul, max(rul) AS max_rul
FROM labelled
"""

LIFETIME_SUMMARY = f"""{_RUNS}
SELECT count(*) AS n_tools, avg(lifetime) AS mean_life, stddev_samp(lifetime) AS std_life,
    min(lifetime) AS min_life, quantile_cont(lifetime, 0.25) AS q25_life, median(lifetime) AS median_life,
    quantile_cont(lifetime, 0.75) AS q75_life, max(lifetime) AS max_life
FROM labelled WHERE step_no = 1
"""

WEAR_CURVES = f"""{_RUNS}
SELECT tool_key, step_no, filename, c, vb, coalesce(vb >= 150, false) AS over_limit FROM labelled
"""

HEALTHY_WINDOWS = f"""{_RUNS}
SELECT filename, tool_key, rul_share, count(*) FILTER (rul_share > 0.5) OVER () <= 10 AS fallback
FROM labelled WHERE step_no >= 10 QUALIFY fallback OR rul_share > 0.5
"""

WEAR_STATUS = f"""{_RUNS}
SELECT m AS machine, t AS tool, count(*) AS n_runs, arg_max(filename, step_no) AS last_filename, max(c) AS last_c,
    arg_max(vb, step_no) FILTER (vb IS NOT NULL) AS last_wear, min(c) FILTER (vb >= 150) AS limit_c
FROM labelled GROUP BY m, t
"""
