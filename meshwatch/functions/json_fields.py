"""Extract typed columns from known keys in JSON payloads::

    read_fields(messages, label=flag_field("Is_Malicious"), features=number_array_field(["SNR", "Error_Rate"]))

A missing value or a JSON type mismatch produces null in the affected column only.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    octet_length,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructType, VariantType

from meshwatch.functions import json_values as values
from meshwatch.functions.clock import parse_wall_time

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class Field(NamedTuple):
    """Specification for building a column from JSON keys whose values are read as doubles or variants."""

    keys: tuple[str, ...]
    from_doubles: bool
    build: Callable[..., Column]


def number(key: str) -> Field:
    """Return a field that reads ``key`` as a number."""
    return Field((key,), True, lambda value: value)


def number_array_field(keys: Sequence[str]) -> Field:
    """Return a field that reads ``keys`` into an array of numbers, in the given order."""
    return Field(tuple(keys), True, array)


def number_array_field_by(
    case_col: str, keys_by_case: Mapping[str, Sequence[str]]
) -> Field:
    """Like ``number_array_field``, but look up the keys by the value of ``case_col``; null if unmatched."""
    all_keys = tuple(
        dict.fromkeys(key for keys in keys_by_case.values() for key in keys)
    )

    def build(*columns: Column) -> Column:
        by_key = dict(zip(all_keys, columns))
        cases = (
            when(col(case_col) == name, array(*map(by_key.get, keys_by_case[name])))
            for name in keys_by_case
        )
        return coalesce(*cases, lit(None).cast("array<double>"))

    return Field(all_keys, True, build)


def flag_field(key: str) -> Field:
    """Return a field that reads ``key`` as a numeric 0/1 flag."""
    return Field((key,), True, values.zero_or_one)


def integer_field(key: str) -> Field:
    """Return a field that reads ``key`` as an integer."""
    return Field((key,), False, values.as_integer)


def text(key: str) -> Field:
    """Return a field that reads ``key`` as a string."""
    return Field((key,), False, values.as_text)


def string_array_field(key: str) -> Field:
    """Return a field that reads ``key`` as an array of strings."""
    return Field((key,), False, values.as_texts)


def raw_json_field(key: str) -> Field:
    """Return a field that serializes the value of ``key`` as JSON, regardless of its type."""
    return Field((key,), False, to_json)


def timestamp_field(key: str) -> Field:
    """Return a field that parses ``key`` as a UTC timestamp in yyyy-MM-dd HH:mm:ss format."""
    return Field(
        (key,), False, lambda value: values.let(values.as_text(value), parse_wall_time)
    )


def read_fields(messages: DataFrame, **fields: Field) -> DataFrame:
    """Add one column per field, dropping messages whose payload is not a JSON object."""
    return with_fields(messages, **fields).where("readable").drop("readable")


def with_fields(messages: DataFrame, **fields: Field) -> DataFrame:
    """Add one column per field and a ``readable`` flag that is true if the payload is a JSON object."""
    keys = dict.fromkeys(key for field in fields.values() for key in field.keys)
    variant_keys = {
        key for field in fields.values() if not field.from_doubles for key in field.keys
    }
    aliases = {key: f"slot{index}" for index, key in enumerate(keys)}
    parsed_df = values.with_parsed_column(
        messages, "_record", _parse_payload(col("payload"), aliases, variant_keys)
    )

    def get_value(field: Field, key: str) -> Column:
        value = col(f"_record.{aliases[key]}")
        return (
            values.as_number(value)
            if field.from_doubles and key in variant_keys
            else value
        )

    columns = {
        name: field.build(*(get_value(field, key) for key in field.keys))
        for name, field in fields.items()
    }
    return parsed_df.withColumns(columns | {"readable": isnotnull("_record")}).drop(
        "_record"
    )


def _parse_payload(
    payload: Column, aliases: dict[str, str], variant_keys: set[str]
) -> Column:
    """Parse a payload into a struct with one field per key, or null if it is not a JSON object.

    Nearly all payloads are flat objects that match the expected schema, so they take a much cheaper
    typed fast path. All other payloads fall back to a full parse.
    """

    def build_schema(names, corrupt_field: str) -> StructType:
        schema = StructType()
        for name, key in zip(names, aliases):
            schema.add(name, VariantType() if key in variant_keys else DoubleType())
        return schema.add(corrupt_field, StringType())

    def entries_to_struct(entries: Column) -> Column:
        def build_struct(doubles: Column) -> Column:
            columns = (
                (entries[key] if key in variant_keys else doubles[index]).alias(alias)
                for index, (key, alias) in enumerate(aliases.items())
            )
            return struct(*columns, lit(None).cast("string").alias("misfit"))

        doubles = values.extract_numbers(
            entries, lit(list(aliases)).cast("array<string>")
        )
        return when(entries.isNotNull(), values.let(doubles, build_struct))

    # Requiring the only closing brace to be the last character rules out undetected trailing content.
    brace_offset = octet_length(substring_index(payload, "}", 1))
    is_flat = payload.startswith("{") & (brace_offset + 1 == octet_length(payload))
    corrupt_col = max(aliases, key=len, default="") + "_misfit"
    typed_record = from_json(
        payload,
        build_schema(aliases, corrupt_col),
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": corrupt_col},
    )
    return values.let(
        when(is_flat, typed_record.cast(build_schema(aliases.values(), "misfit"))),
        lambda record: when(
            record.isNotNull() & record["misfit"].isNull(), record
        ).otherwise(values.let(values.parse_json_object(payload), entries_to_struct)),
    )
