"""DuckDB SQL for the signal queries. Spectral queries are omitted because SQL has no FFT."""

_SIGNAL_CTES = """
WITH channels AS (
    SELECT DISTINCT ON (filename, grp, channel) *,
        grp IN ('signals_machine', 'signals_sensor') AND NOT starts_with(channel, 'time_') AS measured,
        list_filter(samples[:10000], lambda v: isfinite(v)) AS kept
    FROM run_signals
), signals AS (
    SELECT * FROM channels WHERE measured AND len(kept) > 0
)
"""

CHANNEL_CATALOG = f"""{_SIGNAL_CTES}
SELECT grp, channel, count(*) AS n_files, min(n)::INT AS min_length, max(n)::INT AS max_length,
    sum(n)::BIGINT AS total_samples, sum(n - n_finite)::BIGINT AS n_non_finite,
    count(*) FILTER (n > 10000) AS n_over_limit
FROM (
    SELECT *, coalesce(len(samples), 0) AS n,
        coalesce(len(list_filter(samples, lambda v: isfinite(v))), 0) AS n_finite
    FROM channels
) GROUP BY grp, channel
"""

CLEAN_SAMPLES = f"""{_SIGNAL_CTES}
SELECT filename, grp, channel, len(kept)::INT AS n_samples,
    (least(len(samples), 10000) - len(kept))::INT AS n_removed, kept AS samples
FROM signals
"""

TIME_STATISTICS = f"""{_SIGNAL_CTES}
SELECT filename, grp, channel, count(*)::INT AS n_samples, sqrt(avg(v * v)) AS rms, stddev_pop(v) AS std,
    max(v) - min(v) AS ptp
FROM (SELECT filename, grp, channel, unnest(kept) AS v FROM signals) GROUP BY filename, grp, channel
"""

SIGNAL_COVERAGE = f"""{_SIGNAL_CTES}
SELECT filename, listed IS NOT NULL AS in_manifest, coalesce(n, 0) AS n_channels, coalesce(usable, 0) AS n_usable,
    CASE WHEN listed IS NULL THEN 'unlisted' WHEN n IS NULL THEN 'no_signals'
         WHEN usable IS NULL THEN 'unusable' ELSE 'ok' END AS status
FROM (SELECT DISTINCT filename, true AS listed FROM milling_runs)
FULL JOIN (SELECT filename, count(*) AS n FROM channels GROUP BY filename) USING (filename)
LEFT JOIN (SELECT filename, count(*) AS usable FROM signals GROUP BY filename) USING (filename)
"""
