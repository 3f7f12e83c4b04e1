"""Schemas and readers for the Parquet tables and logs used as job inputs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meshwatch.records import LABEL, MEASURES_DDL
from meshwatch.session import BATCH_BYTES, cores, get_shuffle_partitions, get_size_limit
from meshwatch.sources import files

# Compressed JSON is small on disk but slow to parse, so the target size per task is below
# Spark's minimum input split size.
_JSON_BYTES_PER_TASK = 256 << 10
_MIN_SPLIT_BYTES = 4 << 20
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Table:
    """Definition of a table stored as a single Parquet file or a directory tree of Parquet files."""

    name: str
    schema: str
    holds_json: bool = False

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` as a batch DataFrame."""
        _limit_listing_parallelism(spark)
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return self._spread(reader.parquet(path), path)

    def stream(
        self, spark: SparkSession, path: str, in_order: bool = True
    ) -> DataFrame:
        """Read ``path`` as a stream, starting from its earliest file.

        With ``in_order``, each micro-batch reads all new files so that ids arrive in order. Otherwise
        its size is limited by the session's ``BATCH_BYTES``.
        """
        _limit_listing_parallelism(spark)
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if not in_order:
            reader = reader.option(
                "maxBytesPerTrigger", get_size_limit(spark, BATCH_BYTES)
            )
        if files.file_size(spark, path) is None:
            return reader.parquet(path)
        # The streaming file source only accepts a single file as a glob pattern.
        return self._spread(reader.parquet(f"{path[:-1]}[{path[-1]}]"), path)

    def _spread(self, rows: DataFrame, path: str) -> DataFrame:
        """Repartition a single small file to parallelize JSON parsing; Spark already splits larger inputs."""
        size_bytes = (self.holds_json and files.file_size(rows.sparkSession, path)) or 0
        num_tasks = min(cores(rows.sparkSession), size_bytes // _JSON_BYTES_PER_TASK)
        num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
        return (
            rows.repartition(num_tasks, rows.columns[0])
            if num_tasks > 2 * num_splits
            else rows
        )


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap listing tasks: Spark defaults to one per directory, and logs have a directory per topic and batch."""
    if spark.conf.get(_LISTING_PARALLELISM_CONF, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_CONF, get_shuffle_partitions(spark))


SENSOR_MESSAGES = Table(
    "sensor_messages",
    "message_id bigint, topic string, appended_at timestamp, message_key string, payload string",
    holds_json=True,
)
PREDICTION_MESSAGES = Table(
    "prediction_messages",
    "message_id bigint, appended_at timestamp, payload string",
    holds_json=True,
)
INGEST_REQUESTS = Table(
    "ingest_requests",
    "request_id bigint, received_at timestamp, data_type string, client_id string, body string",
    holds_json=True,
)
SENSOR_ARCHIVE = Table(
    "sensor_archive",
    "archive_id bigint, client_id string, payload string, received_at timestamp",
    holds_json=True,
)
CONFIG_MESSAGES = Table(
    "config_messages",
    "config_id bigint, topic string, published_at timestamp, payload string",
)
NODE_READINGS = Table(
    "node_readings",
    "row_id bigint, node_id bigint, reported_at timestamp, ip_address string, "
    f"{MEASURES_DDL}, {LABEL} int",
)
MODEL_SCORES = Table(
    "model_scores",
    "run_id bigint, model_name string, avg_accuracy double, avg_precision double, "
    "avg_recall double, avg_f1 double, training_seconds double",
)
UPLOADS = Table(
    "uploads",
    "upload_id bigint, file_name string, target_column string, uploaded_at timestamp",
)
UPLOAD_LINES = Table(
    "upload_lines", "upload_id bigint, line_no bigint, line_text string"
)
FLAGGED_IPS = Table("flagged_ips", "ip_address string, listed_at timestamp")


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of rows on the driver, such as a report."""
    return spark.createDataFrame(to_arrow_table(rows, arrow_schema(schema)), schema)


def large_row_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that flushes row groups early enough to handle multi-megabyte rows."""
    parquet_options = {
        "parquet.block.size": str(16 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    return rows.write.options(**parquet_options)


def read_output(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read all job output under ``folder`` with ``schema``, or return an empty DataFrame if there is none."""
    if not files.exists(spark, folder):
        return create_small_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder)
