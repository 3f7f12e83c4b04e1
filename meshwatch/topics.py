"""Topic names and filters on the ``topic`` column of a message log."""

import operator
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substr, when

# Client topic names consist of one of these prefixes followed by the client ID.
TRAIN_PREFIX = "sensor_train_"
PRED_PREFIX = "sensor_pred_"
ARCHIVE_PREFIX = "sensor_data_topic_"
TRAIN_PATTERN = f"{TRAIN_PREFIX}.*"
PRED_PATTERN = f"{PRED_PREFIX}.*"
ARCHIVE_PATTERN = f"{ARCHIVE_PREFIX}.*"
CLIENT_PATTERN = f"{TRAIN_PATTERN}|{PRED_PATTERN}"

# Topics that the jobs publish to.
RACE_TOPIC = "race"
COMPARISON_TOPIC = "optimization_results"
PROCESSED_TOPIC = "processed_data_topic"
PREDICTED_TOPIC = "predicted_data_topic"
METRICS_TOPIC = "metrics_data_topic"

# Feature selectors, with the config topic each publishes to and the sensor topic each consumes.
SELECTORS = ("lst", "ga", "pso", "dnn")
CONFIG_TOPICS = (
    "lst_results",
    "ga_optimisation_results",
    "pso_optimization_results",
    "dnn_result",
)
SENSOR_TOPICS = tuple(f"{selector}_sensor_data_topic" for selector in SELECTORS)


def extract_prefixes(pattern: str) -> list[str]:
    """Return the literal prefixes of a pattern like ``a_.*|b_.*``, or an empty list for other patterns."""
    branches = pattern.split("|")
    return (
        [b[:-2] for b in branches]
        if all(re.fullmatch(r"[\w-]+\.\*", b, re.ASCII) for b in branches)
        else []
    )


def matches_pattern(pattern: str) -> Column:
    """Return a predicate that tests whether the full topic name matches a regular expression.

    Literal prefixes become ``startswith`` filters, which can be pushed down to Parquet scans.
    """
    if prefixes := extract_prefixes(pattern):
        return reduce(operator.or_, map(col("topic").startswith, prefixes))
    return col("topic").rlike(rf"(?s)\A(?:{pattern})\z")


def extract_client_id(prefix: str) -> Column:
    """Extract the client ID from a topic name that starts with ``prefix``."""
    return substr("topic", lit(len(prefix) + 1))


def lookup_by_topic(values_by_topic: Mapping[str, object]) -> Column:
    """Return the value or expression mapped to each row's topic, or null for unmapped topics."""
    cases = [
        when(col("topic") == topic, value) for topic, value in values_by_topic.items()
    ]
    return coalesce(*cases, lit(None))


def get_config_selector() -> Column:
    """Return the selector that publishes to each row's config topic."""
    return lookup_by_topic(dict(zip(CONFIG_TOPICS, SELECTORS)))


def get_message_selector() -> Column:
    """Return the selector that consumes each row's sensor topic."""
    return lookup_by_topic(dict(zip(SENSOR_TOPICS, SELECTORS)))
