"""DuckDB reference SQL for the config queries."""

from meshwatch.plans import common_sql as sql

_VALID_CONFIGS = f"""(
    SELECT config_id, topic, published_at, json_extract_string(doc, '$.features[*]') AS names,
        {sql.number("mse")} AS mse, {sql.number("accuracy")} AS accuracy
    FROM {sql.json_objects("config_messages", "config_id")}
    WHERE json_type(doc, '/features') = 'ARRAY'
        AND list_distinct(json_type(doc, '$.features[*]')) = ['VARCHAR'])"""
_FIRST_RACE_CONFIG = f"(SELECT * EXCLUDE (topic) FROM {_VALID_CONFIGS} WHERE topic = 'race' ORDER BY config_id LIMIT 1)"
_SELECTOR_CONFIGS = f"""(
    SELECT split_part(topic, '_', 1) AS selector, * EXCLUDE (topic) FROM {_VALID_CONFIGS}
    WHERE topic IN ('lst_results', 'ga_optimisation_results', 'pso_optimization_results', 'dnn_result'))"""
_FEATURE_VALUES = f"[{sql.NUMBER_BY_NAME} FOR name IN names]"

WINNING_CONFIG = f"""
SELECT generate_subscripts(names, 1)::INT AS feature_no, unnest(names) AS feature, config_id,
    {sql.to_utc("published_at")} AS published_at, mse
FROM {_FIRST_RACE_CONFIG}
"""

LATEST_CONFIGS = f"""
SELECT selector, config_id, {sql.to_utc("published_at")} AS published_at, names AS features, mse, accuracy,
    count(*) OVER (PARTITION BY selector) AS versions
FROM {_SELECTOR_CONFIGS}
QUALIFY config_id = max(config_id) OVER (PARTITION BY selector)
"""

EFFECTIVE_FEATURES = f"""
SELECT message_id, split_part(topic, '_', 1) AS selector, config_id, {_FEATURE_VALUES} AS features
FROM {sql.SENSOR_OBJECTS} AS message
LEFT JOIN {_SELECTOR_CONFIGS} AS config
    ON topic = config.selector || '_sensor_data_topic' AND published_at <= appended_at
WHERE regexp_full_match(topic, '(lst|ga|pso|dnn)_sensor_data_topic')
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY published_at DESC, config_id DESC) = 1
"""

FEATURE_VECTORS = f"""
SELECT *, label IS NOT NULL AND list_count(features) = len(features) AS usable
FROM (
    SELECT message_id, {_FEATURE_VALUES} AS features, {sql.LABEL} AS label
    FROM (SELECT *, (SELECT names FROM {_FIRST_RACE_CONFIG}) AS names FROM {sql.SENSOR_OBJECTS})
    WHERE starts_with(topic, 'sensor_train_') AND names IS NOT NULL)
"""

TRAINING_FEED_OUTCOMES = f"""
SELECT substr(topic, 14) AS client_id, count(*) AS messages,
    count(*) FILTER (features IS NULL) AS unreadable,
    count(*) FILTER (list_count(features) < len(features)) AS bad_features,
    count(*) FILTER (list_count(features) = len(features) AND label IS NULL) AS bad_label,
    count(*) FILTER (usable AND label = 0) AS benign,
    count(*) FILTER (usable AND label = 1) AS malicious
FROM sensor_messages LEFT JOIN ({FEATURE_VECTORS}) USING (message_id)
WHERE starts_with(topic, 'sensor_train_') AND EXISTS {_FIRST_RACE_CONFIG}
GROUP BY 1
"""
