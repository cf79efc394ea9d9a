"""DuckDB SQL for the final output tables of the device alert streams."""

INTERFACE_ALERTS = """
SELECT log_id, 'INTF_DOWN' AS rule_name, device_id, ts, message
FROM device_logs WHERE regexp_matches(message, 'Interface[^\\n]*down')
UNION
SELECT log_id, 'INTF_RECOVERY', device_id, ts, message
FROM device_logs WHERE regexp_matches(message, 'Interface GigabitEthernet[^\\n]*down')
"""

CPU_ALERTS = """
SELECT device_id, interval_start, poll_id, reading,
    count(*) OVER (PARTITION BY device_id, interval_start) AS n_polls
FROM (
    SELECT DISTINCT *, to_timestamp(floor(epoch_us(ts) / 5000000) * 5) AS interval_start
    FROM device_polls WHERE metric = 'cpu_load' AND ts IS NOT NULL AND isfinite(reading)
)
QUALIFY row_number() OVER (PARTITION BY device_id, interval_start ORDER BY ts DESC, poll_id DESC) = 1
    AND reading > 80
"""

RULE_TABLE_ALERTS = """
WITH rules (rule_name, pattern, applies_always) AS (
    VALUES ('INTF_DOWN', 'Interface.*down', true), ('INTF_RECOVERY', 'Interface GigabitEthernet.*down', true),
           ('ANY_DOWN', '[iI][nN][tT][eE][rR][fF][aA][cC][eE].*[dD][oO][wW][nN]', false),
           ('LINK_CHANGE', 'came up|flaps', false), ('TRAY_HIGH', 'runs at 9[0-9] percent', false)
)
SELECT DISTINCT log_id, rule_name, device_id, ts, regexp_extract(message, pattern) AS matched_text
FROM device_logs JOIN rules ON regexp_matches(message, pattern)
WHERE applies_always OR epoch_us(received_at) >= epoch_us(TIMESTAMP '2025-03-06')
"""

OVERLOAD_EPISODES = """
WITH counted AS (
    SELECT DISTINCT device_id, poll_id, ts, reading FROM device_polls
    WHERE metric = 'cpu_load' AND isfinite(reading) AND epoch_us(received_at) - epoch_us(ts) <= 48 * 3600e6
), neighboured AS (
    SELECT *,
        coalesce(lag(reading) OVER polls > 80 AND epoch_us(ts) - epoch_us(lag(ts) OVER polls) <= 10e6, false) AS joins,
        lead(ts) OVER polls AS next_ts
    FROM counted WINDOW polls AS (PARTITION BY device_id ORDER BY ts, poll_id)
), numbered AS (
    SELECT *, count(*) FILTER (NOT joins) OVER (PARTITION BY device_id ORDER BY ts, poll_id) AS episode_no
    FROM neighboured WHERE reading > 80
)
SELECT device_id, first(poll_id ORDER BY ts, poll_id) AS first_poll_id, min(ts) AS started_at, max(ts) AS last_high_at,
    last(CASE WHEN epoch_us(next_ts) - epoch_us(ts) <= 10e6 THEN next_ts END ORDER BY ts, poll_id) AS recovered_at,
    count(*) AS n_polls, max(reading) AS peak_reading
FROM numbered GROUP BY device_id, episode_no
"""
