"""Profile free-form payload keys and map them to archive columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    when,
)

from meshwatch.functions.json_values import as_text, filter_json_objects, json_type, let

# Reserved archive columns. A payload key with the same name never becomes a column.
BASE_COLUMNS = ("archive_id", "client_id", "payload", "received_at")

# The id of a row's source message; null for the archive's initial rows.
SOURCE_MESSAGE = "_message_id"

# A map column for the three keys that cannot be column names: "", SOURCE_MESSAGE and OTHER_KEYS.
OTHER_KEYS = "_other_keys"


def profile_keys(messages_df: DataFrame) -> DataFrame:
    """Return message and topic counts and first/last seen times per top-level key and JSON type."""
    entries_df = filter_json_objects(messages_df).select(
        "topic", "appended_at", explode("entries")
    )
    typed_df = entries_df.select(
        col("key").alias("key_name"),
        json_type(col("value")).alias("json_type"),
        "topic",
        "appended_at",
    )
    return typed_df.groupBy("key_name", "json_type").agg(
        count("*").alias("messages"),
        count_distinct("topic").alias("topics"),
        F.min("appended_at").alias("first_seen"),
        F.max("appended_at").alias("last_seen"),
    )


def column_names(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``column_name`` derived from the payload keys, with its ``messages`` count and aggregates.

    Rows that need no key column are grouped under a null name, so the aggregates cover every row.
    """
    names = transform(map_keys("entries"), lambda key: lower(key))
    key_columns = array_except(names, lit(list(BASE_COLUMNS)))
    exploded_df = df.withColumn("column_name", explode_outer(key_columns))
    return exploded_df.groupBy("column_name").agg(
        count("*").alias("messages"), *aggregates
    )


def find_new_columns(incoming_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Return the columns required by the incoming ``entries`` that are missing from the archive."""
    keys = map_keys("entries")
    spellings = let(
        transform(keys, lambda key: lower(key)),
        lambda names: transform(
            names,
            lambda name, index: struct(
                name.alias("column_name"),
                keys[index].alias("spelling"),
                (array_position(names, name) == index + 1).alias("is_first"),
            ),
        ),
    )
    required_df = (
        incoming_df.select("message_id", inline(spellings))
        .where(~col("column_name").isin(*BASE_COLUMNS))
        .groupBy("column_name")
        .agg(
            F.min("message_id").alias("first_message_id"),
            count_if("is_first").alias("messages"),
            count_distinct("spelling").cast("int").alias("spellings"),
        )
    )
    return required_df.join(
        column_names(filter_json_objects(archive_df)), "column_name", "anti"
    )


def extend_columns(
    existing_columns: Sequence[str], column_counts: Sequence[Row]
) -> list[str]:
    """Return the existing key columns followed by new ones from ``column_names`` rows, most frequent first."""
    excluded = {None, "", SOURCE_MESSAGE, OTHER_KEYS, *existing_columns}
    new_rows = (row for row in column_counts if row.column_name not in excluded)
    sorted_rows = sorted(new_rows, key=lambda row: (-row.messages, row.column_name))
    return [*existing_columns, *(row.column_name for row in sorted_rows)]


def expand_keys_to_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build archive rows: the base columns, then each key column populated from ``entries`` as JSON text."""
    base_cols = (*BASE_COLUMNS, SOURCE_MESSAGE)
    value_map = col("_cells")
    mapped_df = df.select(
        *base_cols, explode(array(_cells(col("entries")))).alias("_cells")
    )
    other_entries = map_filter(
        value_map, lambda name, _: ~name.isin(*BASE_COLUMNS, *columns)
    )
    key_cols = (value_map[name].alias(name) for name in columns)
    return mapped_df.select(*base_cols, *key_cols, other_entries.alias(OTHER_KEYS))


def _cells(entries: Column) -> Column:
    """Map lower-cased keys to JSON text. If keys differ only by case, use the one that sorts first."""

    def build_deduplicated_map(names: Column) -> Column:
        def build_entry(name: Column) -> Column:
            key = array_min(F.filter(map_keys(entries), lambda key: lower(key) == name))
            return struct(name, to_json(element_at(entries, key)))

        return map_from_entries(transform(array_distinct(names), build_entry))

    def build_map(names: Column) -> Column:
        direct_map = map_from_arrays(
            names, transform(map_values(entries), lambda v: to_json(v))
        )
        is_unique = size(array_distinct(names)) == size(names)
        return when(is_unique, direct_map).otherwise(build_deduplicated_map(names))

    return let(transform(map_keys(entries), lambda key: lower(key)), build_map)


def unpivot_key_columns(archive_df: DataFrame) -> DataFrame:
    """Unpivot the archive's key columns to one row per non-null cell, with its JSON type and decoded value."""
    names = archive_df.columns[len(BASE_COLUMNS) + 1 : -1]
    aliases = [f"slot{index}" for index in range(len(names))]
    value_map = map_from_arrays(lit(names), array(*aliases)).cast("map<string,string>")
    unpivoted_df = archive_df.toDF(
        *BASE_COLUMNS, SOURCE_MESSAGE, *aliases, OTHER_KEYS
    ).select(
        "archive_id",
        explode(map_concat(value_map, OTHER_KEYS)).alias("column_name", "json"),
    )
    json_text = col("json")
    first_char = substring("json", 1, 1)
    value_type = (
        when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return unpivoted_df.where(json_text.isNotNull()).select(
        "archive_id",
        "column_name",
        value_type.alias("json_type"),
        when(value_type == "number", json_text.try_cast("double")).alias(
            "number_value"
        ),
        when(value_type == "string", let(try_parse_json(json_text), as_text)).alias(
            "text_value"
        ),
    )
