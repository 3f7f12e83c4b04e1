"""DuckDB reference SQL for the statistical queries."""

from meshwatch.plans import common_sql as sql
from meshwatch.records import MEASURE_KEYS, MEASURES

_ALL_CELLS = f"""(
    SELECT row_id, is_malicious AS label,
        unnest({list(MEASURES)}) AS feature, unnest([{sql.MEASURE_COLUMNS}]) AS x
    FROM node_readings)"""
_FINITE_CELLS = f"(SELECT * FROM {_ALL_CELLS} WHERE isfinite(x))"
_COMPLETE_CELLS = f"""(
    SELECT * FROM {_FINITE_CELLS} WHERE label IN (0, 1)
    QUALIFY count(*) OVER (PARTITION BY row_id) = {len(MEASURES)})"""
_TRAINING_CELLS = f"""(
    SELECT client_id, day, label, name AS feature, {sql.NUMBER_BY_NAME} AS x
    FROM (
        SELECT substr(topic, 14) AS client_id, {sql.to_utc("appended_at")}::DATE AS day, doc,
            {sql.LABEL} AS label, unnest({list(MEASURE_KEYS)}) AS name
        FROM {sql.SENSOR_OBJECTS} WHERE starts_with(topic, 'sensor_train_'))
    WHERE label IS NOT NULL)"""

CORRELATION_MATRIX = f"""
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS pairs, {sql.correlation("a.x", "b.x")} AS r
FROM {_FINITE_CELLS} AS a JOIN {_FINITE_CELLS} AS b USING (row_id)
GROUP BY 1, 2
"""

LABEL_CORRELATIONS = f"""
SELECT *, row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, feature)::INT AS ranking,
    ranking <= 5 AS selected
FROM (
    SELECT feature, count(*) AS pairs, {sql.correlation("x", "label")} AS r
    FROM {_FINITE_CELLS} WHERE label IN (0, 1) GROUP BY 1)
"""

ANOVA_SCORES = f"""
SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature)::INT AS ranking,
    ranking <= 5 AS selected
FROM (
    SELECT feature, CASE WHEN count(DISTINCT label) = 2 AND count(DISTINCT (label, x)) > 2 THEN
        sum((class_mean - mean) ^ 2) * (count(*) - 2) / nullif(sum((x - class_mean) ^ 2), 0) END AS f_score
    FROM (
        SELECT *, avg(x) OVER (PARTITION BY feature) AS mean,
            avg(x) OVER (PARTITION BY feature, label) AS class_mean
        FROM {_COMPLETE_CELLS})
    GROUP BY 1)
"""

_CHI_SQUARE = f"""
WITH shifted AS (SELECT feature, label, x - min(x) OVER ({{scope}}) + 0.000001 AS x FROM {_COMPLETE_CELLS}),
classes AS (
    SELECT feature, sum(x) AS observed,
        sum(sum(x)) OVER same * count(*) / sum(count(*)) OVER same AS expected
    FROM shifted GROUP BY feature, label
    WINDOW same AS (PARTITION BY feature))
SELECT *, row_number() OVER (ORDER BY chi_square DESC NULLS LAST, feature)::INT AS ranking,
    ranking <= 4 AS selected
FROM (
    SELECT feature, CASE WHEN count(*) = 2 THEN sum((observed - expected) ^ 2 / expected) END AS chi_square
    FROM classes GROUP BY 1)
"""
CHI_SQUARE_SCORES = _CHI_SQUARE.format(scope="")
CHI_SQUARE_SCORES_BY_OWN_MINIMUM = _CHI_SQUARE.format(scope="PARTITION BY feature")

CLIENT_TOP_FEATURES = f"""
SELECT client_id, row_number() OVER (PARTITION BY client_id ORDER BY abs(r) DESC, feature)::INT AS ranking,
    feature, pairs, r
FROM (
    SELECT client_id, feature, count(*) AS pairs, round({sql.correlation("x", "label")}, 9) AS r
    FROM {_TRAINING_CELLS} WHERE x IS NOT NULL GROUP BY 1, 2)
WHERE r IS NOT NULL
QUALIFY ranking <= 5
"""

DAILY_FEATURE_RANKINGS = f"""
WITH cells AS (SELECT *, CASE WHEN x IS NOT NULL THEN label END AS y FROM {_TRAINING_CELLS})
SELECT *, row_number() OVER (PARTITION BY as_of_date ORDER BY abs(r) DESC NULLS LAST, feature)::INT AS ranking
FROM (
    SELECT as_of_date, feature, count(x) AS pairs, round({sql.correlation("x", "y")}, 9) AS r
    FROM (SELECT DISTINCT day AS as_of_date FROM cells) JOIN cells ON day <= as_of_date
    GROUP BY 1, 2)
"""
