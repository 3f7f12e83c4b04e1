"""Archive raw payloads, evolving the schema to add a column for each new payload key.

Key columns store values as JSON text, because a key's type can vary between messages. Adding a
column does not rewrite existing files; older rows read as null for that column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import MapType, StringType, StructType

from meshwatch import topics
from meshwatch.functions.json_values import as_text, let, with_entries
from meshwatch.operators import payload_keys
from meshwatch.records import CLIENT_KEY
from meshwatch.sources.tables import SENSOR_ARCHIVE, create_small_df
from meshwatch.streaming import micro_batches
from meshwatch.workspace import cached

_INITIAL_BATCH_ID = -1


class Archive:
    """The archive table in ``folder/rows``, with a catalog that tracks its columns and maximum id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._rows = spark, f"{folder}/rows"
        self._catalog = micro_batches.StateValue(spark, f"{folder}/_catalog")

    def create_if_missing(self, seed_df: DataFrame | None = None) -> None:
        """Create the table if missing, either empty or from ``seed_df`` with key columns backfilled."""
        if self._catalog.load() is None:
            if seed_df is None:
                seed_df = create_small_df(self._spark, [], SENSOR_ARCHIVE.schema)
            df = with_entries(seed_df).withColumn(
                "message_id", lit(None).cast("bigint")
            )
            columns, _, max_id = _columns_and_id_range([], df, "archive_id")
            self._append(df, _INITIAL_BATCH_ID, columns, max_id or 0)

    def append(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch of cached messages that have ``entries`` and a ``client_id``."""
        previous_state = self._catalog.load(batch_id)
        columns, min_id, max_id = _columns_and_id_range(
            previous_state["columns"], messages_df, "message_id"
        )
        if min_id is None:
            return
        # Offsetting message ids gives unique, ordered archive ids without a sort, but may leave gaps.
        id_offset = previous_state["last_id"] + 1 - min_id
        df = messages_df.withColumns(
            {
                "archive_id": col("message_id") + id_offset,
                "received_at": col("appended_at"),
            }
        )
        self._append(df, batch_id, columns, max_id + id_offset)

    def read(self) -> DataFrame:
        """Read all archived rows using the latest schema."""
        schema = StructType.fromDDL(
            f"{SENSOR_ARCHIVE.schema}, {payload_keys.SOURCE_MESSAGE} bigint"
        )
        for name in self._catalog.load()["columns"]:
            schema.add(name, StringType())
        schema.add(payload_keys.OTHER_KEYS, MapType(StringType(), StringType()))
        return self._spark.read.schema(schema).parquet(
            self._rows, recursiveFileLookup=True
        )

    def _append(
        self, df: DataFrame, batch_id: int, columns: list[str], last_id: int
    ) -> None:
        renamed_df = df.withColumnRenamed("message_id", payload_keys.SOURCE_MESSAGE)
        micro_batches.write_batch(
            payload_keys.expand_keys_to_columns(renamed_df, columns),
            self._rows,
            batch_id,
        )
        self._catalog.save(batch_id, {"columns": columns, "last_id": last_id})


def _columns_and_id_range(
    existing_columns: list[str], df: DataFrame, id_column: str
) -> tuple[list[str], int | None, int | None]:
    """Compute the updated key columns and the minimum and maximum id of ``df`` in a single pass."""
    id_aggs = F.min(id_column).alias("first"), F.max(id_column).alias("last")
    column_stats = payload_keys.column_names(df, *id_aggs).collect()
    ids = [
        bound
        for row in column_stats
        for bound in (row.first, row.last)
        if bound is not None
    ]
    return (
        payload_keys.extend_columns(existing_columns, column_stats),
        min(ids, default=None),
        max(ids, default=None),
    )


def with_client(messages_df: DataFrame) -> DataFrame:
    """Add the payload's parsed ``entries`` and the ``client_id`` required for archiving."""
    return with_entries(messages_df).withColumn(
        "client_id", let(col("entries")[CLIENT_KEY], as_text)
    )


def archive_messages(
    spark: SparkSession,
    message_log: str,
    archive: str,
    pattern: str = topics.ARCHIVE_PATTERN,
    start_from: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append messages from matching topics to the archive, adding a column for each new payload key.

    The archive is created if missing, seeded from the ``start_from`` table if one is given. Messages
    that are malformed or have no client id are written to ``archive/quarantine``.
    """
    table = Archive(spark, archive)
    table.create_if_missing(
        SENSOR_ARCHIVE.read(spark, start_from) if start_from else None
    )

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            reason = when(isnull("entries"), "unreadable").otherwise("no_client")
            rejected_df = batch_df.where(isnull("client_id")).withColumn(
                "reason", reason
            )
            quarantine_df = rejected_df.drop("entries", "client_id")
            # This write needs no shuffle, so it populates the batch's cache in the same pass.
            micro_batches.write_batch(quarantine_df, f"{archive}/quarantine", batch_id)
            table.append(batch_df.where(isnotnull("client_id")), batch_id)

    messages_df = with_client(micro_batches.subscribe(spark, message_log, pattern))
    return micro_batches.start(messages_df, archive, archive_batch, every)
