"""DuckDB reference SQL for the upload queries."""

from meshwatch.plans import common_sql as sql

_FIELD = '("(?:[^"]|"")*"|[^",]*),'
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_FILES = f"""
WITH lines AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS place,
        CASE WHEN regexp_full_match(line_text || ',', '({_FIELD})+') THEN [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD}', 1)
        ] END AS fields
    FROM upload_lines WHERE line_text != ''),
headers AS (
    SELECT upload_id, target_column, fields AS header
    FROM lines JOIN uploads USING (upload_id)
    WHERE place = 1 AND file_name ILIKE '%.csv'),
names AS (
    SELECT upload_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name
    FROM headers),
good AS (
    SELECT upload_id, fields, list_position(header, target_column) AS target_no
    FROM lines JOIN headers USING (upload_id)
    WHERE place > 1 AND len(fields) <= len(header))
"""

UPLOAD_COLUMNS = rf"""{_FILES}
SELECT upload_id, column_no, column_name,
    CASE WHEN count(value) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(value, '[+-]?\d+')) THEN 'integer'
         WHEN bool_and(regexp_full_match(value, '{_DECIMAL}')) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(fields) AS row_count, count(fields) - count(value) AS missing_count
FROM (
    SELECT *, CASE WHEN fields[column_no] NOT IN ('', 'NA', 'NaN', 'null') THEN fields[column_no] END AS value
    FROM names LEFT JOIN good USING (upload_id))
GROUP BY ALL
"""

UPLOAD_STATUS = f"""{_FILES}
SELECT upload_id,
    CASE WHEN coalesce(file_name, '') = '' THEN 'no_file'
         WHEN file_name NOT ILIKE '%.csv' THEN 'not_csv'
         WHEN coalesce(below, 0) = 0 THEN 'no_data'
         WHEN list_contains(header, uploads.target_column) THEN 'ready'
         ELSE 'no_target' END AS status,
    coalesce(below, 0) AS data_lines
FROM uploads
LEFT JOIN headers USING (upload_id)
LEFT JOIN (SELECT upload_id, count(*) - 1 AS below FROM lines GROUP BY 1) USING (upload_id)
"""

UPLOAD_TOP_FEATURES = f"""{_FILES}
SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY abs(r) DESC, column_no)::INT AS ranking,
    column_name, pairs, r
FROM (
    SELECT upload_id, column_no, column_name, count(*) AS pairs, round({sql.correlation("x", "y")}, 9) AS r
    FROM (
        SELECT *, try_cast(fields[column_no] AS DOUBLE) AS x, try_cast(fields[target_no] AS DOUBLE) AS y
        FROM names JOIN good USING (upload_id)
        WHERE column_no != target_no AND regexp_full_match(fields[column_no], '{_DECIMAL}')
            AND regexp_full_match(fields[target_no], '{_DECIMAL}'))
    GROUP BY ALL)
WHERE r IS NOT NULL
QUALIFY ranking <= 5
"""
