"""DuckDB SQL for the image catalog. The other image queries are omitted because they require decoding the files."""

FILE_CATALOG = """
SELECT filepath, parts[1] AS category, parts[2] AS side, parts[3] AS folder, parts[4] AS file_name,
    (folder <> 'good')::INT AS label, octet_length(content) AS n_bytes
FROM (SELECT *, string_split(filepath, '/') AS parts FROM product_images)
WHERE len(parts) = 4 AND NOT list_contains(parts, '')
    AND (parts[2] = 'test' OR parts[2] = 'train' AND parts[3] = 'good')
    AND ends_with(parts[4], '.png') AND NOT starts_with(parts[4], '.')
"""
