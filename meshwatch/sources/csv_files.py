"""Read sensor readings from CSV and write tables and reports as CSV. All files have a header row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from meshwatch.functions.statistics import quoted
from meshwatch.operators.ordering import Ordered
from meshwatch.sources import files
from meshwatch.sources.tables import NODE_READINGS

# Headers in raw exports and shards that differ from the table's column names by more than case.
_HEADER_TO_COLUMN = {"timestamp": "reported_at", "sensorid": "node_id"}


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Load readings from Parquet, or from CSV files with a header.

    For CSV, known columns are renamed and cast to the declared schema, and invalid values become
    null; the types of extra columns are inferred. If there is no ``row_id`` column, ids are
    assigned in file order.
    """
    if ".csv" in files.first_file(spark, path).rpartition("/")[2].lower():
        return _read_csv(spark, path)
    return _with_row_ids(spark.read.parquet(path))


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(NODE_READINGS.schema)
    }
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    df = reader.csv(path)
    column_mapping = {
        h: _HEADER_TO_COLUMN.get(h.lower(), h.lower()) for h in df.columns
    }
    if not set(column_mapping.values()) <= set(declared_types):
        df = reader.csv(path, inferSchema=True)

    def cast_column(header: str):
        column = col(quoted(header))
        name = column_mapping.get(header, header)
        if name not in declared_types:
            return column
        value = column.try_cast(declared_types[name])
        if declared_types[name].typeName() in ("integer", "long"):
            # Exports write integers as floats (e.g. 1.0) when the column contains nulls.
            decimal_value = column.try_cast("decimal(38,9)")
            value = when(
                decimal_value % 1 == 0, decimal_value.try_cast(declared_types[name])
            )
        return value.alias(name)

    indexed_df = _with_row_ids(df)
    return indexed_df.select(*map(cast_column, indexed_df.columns))


def _with_row_ids(df: DataFrame) -> DataFrame:
    if "row_id" in map(str.lower, df.columns):
        return df
    indexed_df = Ordered.as_stored(df).running_sums([], row_id=lit(1))
    return indexed_df.select("row_id", *map(quoted, df.columns))


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write CSV files with a header, overwriting the directory. Whitespace is preserved."""
    _csv_writer(df, partition_by).option("partitionOverwriteMode", "static").csv(path)


def write_report(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a small report as one CSV file, or one per partition using dynamic partition overwrite."""
    mode = "dynamic" if partition_by else "static"
    _csv_writer(df.coalesce(1), partition_by).option(
        "partitionOverwriteMode", mode
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv`` or ``write_report``."""
    return spark.read.csv(path, schema, header=True, escape='"')


def _csv_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return writer.partitionBy(*partition_by) if partition_by else writer
