"""DuckDB SQL reference queries for the flow log.

IP addresses are validated by splitting them and counting their groups rather than with a single regex.
"""

import ipaddress

from gaugeworks.functions.network import PRIVATE_NETWORKS, PUBLIC_EXCEPTIONS
from gaugeworks.operators.flows import (
    CAPPED_COLUMNS,
    CATEGORICAL_COLUMNS,
    FLOW_COLUMNS,
    FLOW_KEY,
    NUMERIC_COLUMNS,
    RULE_NAMES,
)

_COLUMNS = ", ".join(FLOW_COLUMNS)
_KEY = ", ".join(FLOW_KEY)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _normalize_column_sql(name: str) -> str:
    stripped = f"regexp_replace({name}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"
    return f"nullif(nullif(nullif({stripped}, ''), 'nan'), 'None') AS {name}"


def _valid_port_sql(name: str) -> str:
    is_numeric = rf"regexp_full_match({name}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"coalesce({is_numeric} AND trunc(try_cast({name} AS DOUBLE)) BETWEEN 0 AND 65535, false)"


def _in_networks_sql(networks: list[str]) -> str:
    predicates = []
    for network in map(ipaddress.ip_network, networks):
        mapped_prefix = 0xFFFF << 32 if network.version == 4 else 0
        predicates.append(
            f"digits BETWEEN '{mapped_prefix + int(network[0]):032x}' AND '{mapped_prefix + int(network[-1]):032x}'"
        )
    return f"({' OR '.join(predicates)})"


_STAGES = rf"""
WITH stripped AS (
    SELECT * REPLACE ({", ".join(_normalize_column_sql(name) for name in FLOW_COLUMNS if name not in NUMERIC_COLUMNS)},
                      CASE WHEN NOT isnan(duration) THEN duration END AS duration)
    FROM flow_records
), normalized AS (
    SELECT * FROM stripped WHERE {" OR ".join(f"{name} IS NOT NULL" for name in FLOW_COLUMNS)}
), uses AS (
    SELECT address, count(*) AS n_uses FROM (SELECT unnest([sip, dip]) AS address FROM stripped)
    WHERE address IS NOT NULL GROUP BY address
), spelled AS (
    SELECT *,
        lower(CASE WHEN contains(address, ':') THEN regexp_replace(address, '%[^%/]+$', '')
                   WHEN contains(address, '.') THEN '::ffff:' || address END) AS body,
        regexp_extract(body, ':({_OCTET_PATTERN}(\.{_OCTET_PATTERN}){{3}})$', 1) AS quad,
        list_transform(string_split(quad, '.'), lambda o: printf('%02x', try_cast(o AS INT))) AS bytes,
        CASE WHEN quad = '' THEN body
             ELSE left(body, -length(quad)) || bytes[1] || bytes[2] || ':' || bytes[3] || bytes[4] END AS text
    FROM uses
), halved AS (
    SELECT address, n_uses,
        list_transform(string_split(text, '::'), lambda h: if(h = '', [], string_split(h, ':'))) AS halves
    FROM spelled
), expanded AS (
    SELECT address, n_uses,
        len(list_filter(flatten(halves), lambda g: NOT regexp_full_match(g, '[0-9a-f]{{1,4}}'))) = 0
            AND (len(halves) = 1 AND len(halves[1]) = 8 OR len(halves) = 2 AND len(flatten(halves)) < 8) AS valid,
        list_transform(halves, lambda h: array_to_string(list_transform(h, lambda g: lpad(g, 4, '0')), '')) AS hex,
        rpad(coalesce(hex[1], ''), 32 - length(coalesce(hex[2], ''))::INT, '0') || coalesce(hex[2], '') AS digits
    FROM halved
), addresses AS (
    SELECT address, n_uses, CASE WHEN valid THEN if(contains(address, ':'), 6, 4) END AS ip_version,
        coalesce(valid AND {_in_networks_sql(PRIVATE_NETWORKS)} AND NOT {_in_networks_sql(PUBLIC_EXCEPTIONS)}, false) AS is_private
    FROM expanded
), flagged AS (
    SELECT n.*,
        sip IS NULL OR dip IS NULL OR sport IS NULL OR dport IS NULL OR protocol IS NULL
            OR sent_data IS NULL OR rcvd_data IS NULL OR duration IS NULL AS incomplete,
        s.ip_version IS NULL OR d.ip_version IS NULL AS bad_ip,
        NOT ({_valid_port_sql("sport")} AND {_valid_port_sql("dport")}) AS bad_port,
        coalesce(least({", ".join(NUMERIC_COLUMNS)}) < 0, false) AS has_negative,
        coalesce(sent_pk = 0 AND sent_data > 0 OR rcvd_pk = 0 AND rcvd_data > 0, false) AS bytes_without_packets,
        coalesce(upper(state) IN ('DROP', 'DENY', 'RESET', 'BLOCK', 'REJECT')
                 AND greatest(sent_data, rcvd_data) > 0, false) AS blocked_with_data,
        CASE WHEN incomplete THEN 'incomplete'
             WHEN bad_ip OR bad_port OR has_negative THEN 'invalid'
             WHEN bytes_without_packets OR blocked_with_data THEN 'inconsistent'
             ELSE 'accepted' END AS verdict,
        (s.is_private AND d.is_private)::INT AS is_private_to_private
    FROM normalized n LEFT JOIN addresses s ON sip = s.address LEFT JOIN addresses d ON dip = d.address
), staged AS (
    SELECT *, min(row_id) OVER flow AS first_row_id, count(*) OVER flow AS n_seen,
        max(loaded_at) OVER flow AS last_loaded_at,
        if(row_id > first_row_id, 'duplicate', verdict) AS stage
    FROM flagged WINDOW flow AS (PARTITION BY {_KEY})
), capped AS (
    SELECT *, {", ".join(f"quantile_cont({c}::DOUBLE, 0.995) OVER () AS {c}_cap" for c in CAPPED_COLUMNS)}
    FROM staged WHERE stage = 'accepted'
), clean AS (
    SELECT * REPLACE ({", ".join(f"least({c}, {c}_cap) AS {c}" for c in CAPPED_COLUMNS)}) FROM capped
), model AS (
    SELECT * REPLACE ({", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in CATEGORICAL_COLUMNS)}),
        sent_data + rcvd_data AS total_bytes, sent_pk + rcvd_pk AS total_packets,
        if(total_packets > 0, total_bytes / total_packets, 0) AS bytes_per_packet,
        if(duration > 0, total_bytes / duration, 0) AS bytes_per_second
    FROM clean
), verdicts AS (
    SELECT row_id, r.loaded_at, coalesce(f.verdict, 'blank') AS verdict,
        if(f.verdict = 'accepted', f.sent_data::DOUBLE + f.rcvd_data, NULL) AS total_bytes,
        if(f.verdict = 'accepted', f.is_private_to_private, NULL) AS is_private_to_private
    FROM flow_records r LEFT JOIN flagged f USING (row_id)
)
"""

NORMALIZED_RECORDS = f"{_STAGES} SELECT row_id, {_COLUMNS} FROM normalized"

ADDRESS_CLASSES = f"{_STAGES} SELECT * FROM addresses"

RULE_FLAGS = f"{_STAGES} SELECT row_id, {', '.join(RULE_NAMES)} FROM flagged"

FIRST_RECORDS = (
    f"{_STAGES} SELECT row_id, {_COLUMNS} FROM staged WHERE stage <> 'duplicate'"
)

MERGED_FIRST_RECORDS = f"""{_STAGES}
SELECT row_id, {_COLUMNS}, n_seen, last_loaded_at FROM staged WHERE stage <> 'duplicate'
"""

DUPLICATE_GROUPS = f"""{_STAGES}
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, {_KEY}, count(*) AS n_members,
    count(DISTINCT [sent_data, sent_pk, rcvd_data, rcvd_pk]) AS n_variants
FROM normalized GROUP BY {_KEY} HAVING count(*) > 1
"""

REJECTED_RECORDS = f"""{_STAGES}
SELECT row_id, coalesce(s.stage, 'blank') AS stage,
    CASE s.stage
        WHEN 'invalid' THEN concat_ws(',', if(bad_ip, 'bad_ip', NULL), if(bad_port, 'bad_port', NULL),
                                      if(has_negative, 'has_negative', NULL))
        WHEN 'inconsistent' THEN concat_ws(',', if(bytes_without_packets, 'bytes_without_packets', NULL),
                                           if(blocked_with_data, 'blocked_with_data', NULL))
    END AS broken_rules,
    if(s.stage = 'duplicate', first_row_id, NULL) AS kept_row_id
FROM flow_records LEFT JOIN staged s USING (row_id) WHERE s.stage IS DISTINCT FROM 'accepted'
"""

CLEAN_RECORDS = f"{_STAGES} SELECT row_id, {_COLUMNS} FROM clean"

MODEL_RECORDS = f"""{_STAGES}
SELECT row_id, {_COLUMNS}, total_bytes, total_packets, bytes_per_packet, bytes_per_second, is_private_to_private
FROM model
"""

OUTLIER_CAPS = _STAGES + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n, max({c}_cap) AS cap,
        count(*) FILTER ({c} > {c}_cap) AS n_above, max({c})::DOUBLE AS max_value,
        coalesce(sum(greatest({c} - {c}_cap, 0)), 0) AS clipped_amount FROM capped"""
    for c in CAPPED_COLUMNS
)

STAGE_COUNTS = f"""{_STAGES}
SELECT 'loaded' AS metric, count(*) AS n FROM flow_records
UNION ALL SELECT 'protocol_matches', count(*) FROM flow_records WHERE protocol = protocol_1
UNION ALL SELECT 'nonblank', count(*) FROM staged
UNION ALL SELECT 'duplicate_members', count(*) FROM staged WHERE n_seen > 1
UNION ALL SELECT 'unique', count(*) FROM staged WHERE stage <> 'duplicate'
UNION ALL SELECT 'incomplete', count(*) FROM staged WHERE stage = 'incomplete'
UNION ALL SELECT 'bad_ip', count(*) FROM staged WHERE stage = 'invalid' AND bad_ip
UNION ALL SELECT 'bad_port', count(*) FROM staged WHERE stage = 'invalid' AND bad_port
UNION ALL SELECT 'has_negative', count(*) FROM staged WHERE stage = 'invalid' AND has_negative
UNION ALL SELECT 'valid', count(*) FROM staged WHERE stage IN ('inconsistent', 'accepted')
UNION ALL SELECT 'inconsistent', count(*) FROM staged WHERE stage = 'inconsistent'
UNION ALL SELECT 'clean', count(*) FROM capped
UNION ALL SELECT 'above_cap', count(*) FROM capped WHERE {" OR ".join(f"{c} > {c}_cap" for c in CAPPED_COLUMNS)}
"""

QUALITY_BY_SOURCE = f"""{_STAGES}
SELECT coalesce(sip, 'Unknown') AS sip, count(*) AS n_records,
    count(*) FILTER (stage = 'duplicate') AS n_duplicate, count(*) FILTER (stage = 'incomplete') AS n_incomplete,
    count(*) FILTER (stage = 'invalid') AS n_invalid, count(*) FILTER (stage = 'inconsistent') AS n_inconsistent,
    count(*) FILTER (stage = 'accepted') AS n_clean, n_clean / n_records AS clean_share
FROM staged GROUP BY 1
"""

ZONE_TRAFFIC = f"""{_STAGES}
SELECT in_zone, out_zone, service, is_private_to_private, count(*) AS n_flows, count(DISTINCT sip) AS n_sources,
    sum(total_bytes) AS total_bytes, coalesce(sum(total_packets), 0)::BIGINT AS total_packets,
    avg(bytes_per_packet) AS mean_bytes_per_packet, avg(bytes_per_second) AS mean_bytes_per_second
FROM model GROUP BY ALL
"""

RECORD_VALIDATION_RESULTS = f"{_STAGES} SELECT * EXCLUDE (loaded_at) FROM verdicts"

HOURLY_VALIDATION_COUNTS = f"""{_STAGES}
SELECT to_timestamp(floor(epoch_us(loaded_at) / 3600000000) * 3600) AS hour_start, count(*) AS n_records,
    count(*) FILTER (verdict = 'blank') AS n_blank, count(*) FILTER (verdict = 'incomplete') AS n_incomplete,
    count(*) FILTER (verdict = 'invalid') AS n_invalid, count(*) FILTER (verdict = 'inconsistent') AS n_inconsistent,
    count(*) FILTER (verdict = 'accepted') AS n_accepted
FROM verdicts GROUP BY 1
"""

# Exact baselines for the two approximate queries.
UNCLIPPED_VALUES = f"{_STAGES} SELECT {', '.join(CAPPED_COLUMNS)} FROM capped"

EXACT_UNIQUENESS = f"""{_STAGES}
SELECT coalesce(day, 'all') AS load_day, count(*) AS n_records, count(DISTINCT first_row_id) AS n_flows,
    count(DISTINCT sip) AS n_sources, count(DISTINCT dip) AS n_destinations
FROM (SELECT *, strftime(make_timestamp(epoch_us(loaded_at)), '%Y-%m-%d') AS day FROM staged) GROUP BY ROLLUP (day)
"""
