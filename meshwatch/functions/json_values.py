"""Column expressions for strict JSON parsing.

The entire input must be valid JSON, keys are case-sensitive, and duplicate keys resolve to the last
value. Types are not coerced: a quoted "1" is never a number.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    forall,
    json_object_keys,
    left,
    length,
    lit,
    ltrim,
    map_from_arrays,
    regexp_extract_all,
    right,
    rtrim,
    schema_of_variant,
    size,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Maps the prefix of a parsed value's SQL type name to its JSON type.
_JSON_TYPES = {
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "ARRA": "array",
    "OBJE": "object",
}

# The pattern matches through the next comma, bracket or brace outside a string literal.
# The split marker is a control character that cannot appear unescaped in valid JSON.
_NEXT_DELIMITER_PATTERN = r'\G(?:"(?:[^"\\]++|\\.)*+"|[^"\[\]{},]++)*+[\[\]{},]'
_SPLIT_MARKER = "\x01"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]


def with_parsed_column(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column from a JSON parsing expression, ensuring each row is parsed only once.

    Predicate pushdown through a plain projection duplicates the expression in the filter. Wrapping
    the expression in a generator blocks the pushdown.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.select("*", explode(array(parse_expr)).alias(name))


def parse_json_object(text: Column) -> Column:
    """Parse the top-level entries into a map of variants; null unless the text is a single JSON object."""
    # The parser ignores content after the first value. Wrapping the text in an array with a trailing
    # sentinel forces it to consume the entire input.
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return let(
        try_parse_json(wrapped),
        lambda pair: when(
            try_variant_get(pair, "$[1]", "bigint") == sentinel,
            try_variant_get(pair, "$[0]", "map<string,variant>"),
        ),
    )


def with_entries(df: DataFrame) -> DataFrame:
    """Add an ``entries`` column with the parsed payload, or null if it is not a JSON object."""
    return with_parsed_column(df, "entries", parse_json_object(col("payload")))


def filter_json_objects(df: DataFrame) -> DataFrame:
    """Keep rows whose payload is a JSON object and add the parsed ``entries`` column."""
    return with_entries(df).where(col("entries").isNotNull())


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: number, string, boolean, null, array or object."""
    type_map = map_from_arrays(lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values())))
    return coalesce(try_element_at(type_map, _type_prefix(value)), lit("null"))


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 4)


def _is_number(value: Column) -> Column:
    return _type_prefix(value).isin(
        [prefix for prefix, name in _JSON_TYPES.items() if name == "number"]
    )


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, returning null for any other value."""
    return when(_is_number(value), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast an integral JSON number to bigint, returning null for any other value."""
    int_value = value.try_cast("bigint")
    is_integral = (value.try_cast("double") == int_value) & (
        value.try_cast("decimal(38,18)") == int_value
    )
    return when(
        (_type_prefix(value) == "BIGI") | (_is_number(value) & is_integral), int_value
    )


def as_text(value: Column) -> Column:
    """Decode a JSON string, returning null for any other value."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_texts(value: Column) -> Column:
    """Decode a JSON array containing only strings, returning null for any other value."""
    return let(
        transform(value.try_cast("array<variant>"), as_text),
        lambda strings: when(has_no_nulls(strings), strings),
    )


def zero_or_one(number: Column) -> Column:
    """Return the number as an int if it is 0 or 1, otherwise null."""
    return when(number == 0, 0).when(number == 1, 1)


def has_no_nulls(values: Column | str) -> Column:
    """Check that an array contains no nulls."""
    return forall(values, lambda value: value.isNotNull())


def extract_numbers(entries: Column, keys: Column) -> Column:
    """Return an array with the number for each key, using null for missing or non-numeric values."""
    return transform(keys, lambda key: let(try_element_at(entries, key), as_number))


def upsert_json_keys(
    df: DataFrame, updates: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Upsert top-level scalars into each ``payload`` that matches ``condition``, and add ``key_count``.

    Matching payloads must be JSON objects. New entries are spliced into the raw text. Replaced members
    and all but the last occurrence of a duplicate key are removed; other members are preserved verbatim.
    """
    payload = col("payload")
    keys = col("_keys")
    update_keys = lit(list(updates))
    prefix = rtrim(
        to_json(struct(*(value.alias(key) for key, value in updates.items()))), lit("}")
    )
    body = ltrim(payload, lit("{ \t\r\n"))

    def should_keep(_: Column, index: Column) -> Column:
        return ~array_contains(
            concat(update_keys, F.slice(keys, index + 2, size(keys))), keys[index]
        )

    members = F.filter(F.slice(_members(body), 1, size(keys)), should_keep)
    rewritten = concat(concat_ws(",", prefix, members), lit("}"))
    key_count = size(
        when(condition, array_union(keys, update_keys)).otherwise(array_distinct(keys))
    )
    can_prepend = (size(keys) > 0) & (col("key_count") == size(keys) + len(updates))
    updated = when(can_prepend, concat(prefix, lit(","), body)).otherwise(rewritten)
    key_count_df = df.withColumn("_keys", json_object_keys(payload)).withColumn(
        "key_count", key_count
    )
    return key_count_df.withColumn(
        "payload", when(condition, updated).otherwise(payload)
    ).drop("_keys")


def _members(body: Column) -> Column:
    """Split the text after an object's opening brace into raw members, followed by a trailing remainder."""

    def consume_token(acc: Column, token: Column) -> Column:
        delimiter = right(token, lit(1))
        ends_member = (acc["depth"] == 0) & delimiter.isin(",", "}")
        depth_delta = (
            when(delimiter.isin("{", "["), 1)
            .when(delimiter.isin("}", "]"), -1)
            .otherwise(0)
        )
        marked_token = concat(left(token, length(token) - 1), lit(_SPLIT_MARKER))
        fragment = when(ends_member, marked_token).otherwise(token)
        return struct(
            (acc["depth"] + depth_delta).alias("depth"),
            concat(acc["text"], fragment).alias("text"),
        )

    initial = struct(lit(0).alias("depth"), lit("").alias("text"))
    return split(
        aggregate(
            regexp_extract_all(body, lit(_NEXT_DELIMITER_PATTERN), 0),
            initial,
            consume_token,
        )["text"],
        _SPLIT_MARKER,
    )
