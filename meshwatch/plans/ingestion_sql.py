"""DuckDB reference SQL for the ingestion queries."""

from meshwatch.plans import common_sql as sql

_BASE_COLUMNS = "('archive_id', 'client_id', 'payload', 'received_at')"
_MESSAGE_ENTRIES = sql.json_entries("sensor_messages", "message_id")
_ARCHIVE_ENTRIES = sql.json_entries("sensor_archive", "archive_id")
_INCOMING = f"""(
    SELECT *, {sql.text("clientId")} AS client_id FROM {sql.SENSOR_OBJECTS}
    WHERE starts_with(topic, 'sensor_data_topic_') AND client_id IS NOT NULL)"""

REJECTED_REQUESTS = f"""
SELECT DISTINCT request_id, {sql.to_utc("received_at")} AS received_at, client_id, data_type, body,
    CASE WHEN coalesce(client_id, '') = '' THEN 'no_client'
         WHEN NOT {sql.is_object("body")} THEN 'unreadable'
         WHEN len(json_keys(body)) = 0 THEN 'empty'
         WHEN coalesce(data_type, '') NOT IN ('train', 'pred') THEN 'bad_type' END AS reason
FROM ingest_requests
WHERE reason IS NOT NULL
"""

TYPED_RECORDS = f"SELECT * FROM {sql.CLIENT_RECORDS}"

KEY_PROFILE = f"""
SELECT key AS key_name, {sql.json_type_name("value")} AS json_type, count(*) AS messages,
    count(DISTINCT topic) AS topics,
    {sql.to_utc("min(appended_at)")} AS first_seen, {sql.to_utc("max(appended_at)")} AS last_seen
FROM {_MESSAGE_ENTRIES} JOIN sensor_messages USING (message_id)
GROUP BY 1, 2
"""

APPENDED_ARCHIVE = f"""
SELECT 'archive' AS origin, archive_id AS source_id, archive_id, client_id, payload,
    {sql.to_utc("received_at")} AS received_at
FROM sensor_archive
UNION ALL
SELECT 'stream', message_id,
    message_id - min(message_id) OVER () + 1 + (SELECT coalesce(max(archive_id), 0) FROM sensor_archive),
    client_id, payload, {sql.to_utc("appended_at")}
FROM {_INCOMING}
"""

NEW_ARCHIVE_COLUMNS = f"""
SELECT lower(key) AS column_name, min(message_id) AS first_message_id,
    count(DISTINCT message_id) AS messages, count(DISTINCT key)::INT AS spellings
FROM {_MESSAGE_ENTRIES} JOIN {_INCOMING} USING (message_id)
WHERE lower(key) NOT IN {_BASE_COLUMNS} AND lower(key) NOT IN (SELECT lower(key) FROM {_ARCHIVE_ENTRIES})
GROUP BY 1
"""

FILLED_ARCHIVE_CELLS = f"""
SELECT archive_id, lower(key) AS column_name, {sql.json_type_name("value")} AS json_type,
    {sql.as_number("value")} AS number_value, {sql.as_string("value")} AS text_value
FROM {_ARCHIVE_ENTRIES}
WHERE lower(key) NOT IN {_BASE_COLUMNS}
QUALIFY row_number() OVER (PARTITION BY archive_id, lower(key) ORDER BY key) = 1
"""
