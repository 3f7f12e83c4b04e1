"""DuckDB reference SQL for selecting the best model of each run."""

_METRIC_COLUMNS = (
    "avg_accuracy",
    "avg_precision",
    "avg_recall",
    "avg_f1",
    "training_seconds",
)

BEST_MODELS = f"""
SELECT run_id, model_name, lower(model_name) AS model_key, {", ".join(_METRIC_COLUMNS)},
    count(*) OVER (PARTITION BY run_id)::INT AS candidates
FROM (
    SELECT DISTINCT run_id, model_name,
        {", ".join(f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in _METRIC_COLUMNS)}
    FROM model_scores)
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY avg_accuracy DESC NULLS LAST, avg_precision DESC NULLS LAST, avg_recall DESC NULLS LAST,
        avg_f1 DESC NULLS LAST, training_seconds NULLS LAST, model_name) = 1
"""
