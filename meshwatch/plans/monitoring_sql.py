"""DuckDB reference SQL for the monitoring queries."""

from meshwatch.plans import common_sql as sql

_PREDICTIONS = f"""(
    SELECT message_id, {sql.to_utc("appended_at")}::DATE AS log_date, {sql.text("clientId")} AS client_id,
        {sql.SENSOR_ID} AS sensor_id, {sql.EVENT_TIME} AS event_time,
        {sql.LABEL} AS label, {sql.PREDICTION} AS prediction
    FROM {sql.json_objects("prediction_messages")}
    WHERE prediction IS NOT NULL)"""
_LABELLED = f"(SELECT * FROM {_PREDICTIONS} WHERE label IS NOT NULL)"
_CONFUSION = """count(*) AS messages,
    count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label < prediction) AS fp,
    count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
_WEIGHTED_METRICS = """(tp + tn) / messages AS accuracy,
    ((tp + fn) * tp / greatest(tp + fp, 1) + (tn + fp) * tn / greatest(tn + fn, 1)) / messages
        AS weighted_precision,
    ((tp + fn) * tp / greatest(tp + fn, 1) + (tn + fp) * tn / greatest(tn + fp, 1)) / messages
        AS weighted_recall,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
        / messages AS weighted_f1"""

WINDOW_METRICS = f"""
SELECT window_no, first_message_id, last_message_id, {_WEIGHTED_METRICS}
FROM (
    SELECT window_no, min(message_id) AS first_message_id, max(message_id) AS last_message_id, {_CONFUSION}
    FROM (SELECT *, (row_number() OVER (ORDER BY message_id) + 999) // 1000 AS window_no FROM {_LABELLED})
    GROUP BY 1)
WHERE messages = 1000
"""

CLIENT_WINDOW_METRICS = f"""
SELECT client_id, window_no, messages, messages = 1000 AS finished, last_message_id, {_WEIGHTED_METRICS}
FROM (
    SELECT client_id, window_no, max(message_id) AS last_message_id, {_CONFUSION}
    FROM (
        SELECT *, (row_number() OVER (PARTITION BY client_id ORDER BY message_id) + 999) // 1000 AS window_no
        FROM {_LABELLED} WHERE client_id IS NOT NULL)
    GROUP BY 1, 2)
"""

CLIENT_METRICS = f"""
SELECT client_id, messages, {_WEIGHTED_METRICS} FROM (SELECT client_id, {_CONFUSION} FROM {_LABELLED} GROUP BY 1)
"""

DAILY_METRICS = f"""
SELECT log_date, tp, fp, fn, tn, (tp + tn) / messages AS accuracy,
    tp / greatest(tp + fp, 1) AS precision_score, tp / greatest(tp + fn, 1) AS recall_score,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc
FROM (SELECT log_date, {_CONFUSION} FROM {_LABELLED} GROUP BY 1)
"""

SENSOR_COUNTS = f"""
SELECT client_id, log_date, count(*) AS messages, count(DISTINCT sensor_id) AS sensors,
    count(DISTINCT sensor_id) FILTER (prediction = 1) AS flagged_sensors
FROM {_PREDICTIONS}
WHERE client_id IS NOT NULL AND sensor_id IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_THREATS = f"""
SELECT client_id, date_trunc('hour', event_time) AS hour_start, count(*) AS scored,
    count(*) FILTER (prediction = 1) AS flagged
FROM {_PREDICTIONS}
WHERE client_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""

SENSOR_STATUS = f"""
SELECT sensor_id, message_id AS last_message_id, event_time AS last_seen, prediction,
    count(*) OVER sensor AS scored, count(*) FILTER (prediction = 1) OVER sensor AS flagged,
    min(event_time) FILTER (prediction = 1) OVER sensor AS first_flagged
FROM {_PREDICTIONS}
WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, message_id DESC) = 1
"""

FLAGGED_IP_PINGS = f"""
SELECT message_id, topic, trim({sql.text("Pinged_IP")}, ' ') AS pinged_ip
FROM {sql.SENSOR_OBJECTS}
WHERE pinged_ip != '' AND pinged_ip IN (SELECT trim(ip_address, ' ') FROM flagged_ips)
"""

LATE_MESSAGES = f"""
SELECT *, date_diff('second', event_time, watermark) AS seconds_late
FROM (
    SELECT message_id, topic, event_time,
        max(event_time) OVER (
            PARTITION BY topic ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS watermark
    FROM (SELECT *, {sql.EVENT_TIME} AS event_time FROM {sql.SENSOR_OBJECTS}))
WHERE event_time < watermark
"""

DEDUPLICATED_MESSAGES = f"""
SELECT message_id, {sql.to_utc("appended_at")} AS appended_at, payload
FROM prediction_messages
WHERE payload IS NOT NULL
QUALIFY message_id = min(message_id) OVER (PARTITION BY payload)
"""
