"""Jobs that ingest uploaded CSV files and export an upload as a table for feature selection."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, posexplode

from meshwatch.functions.csv_fields import as_decimal
from meshwatch.operators.uploads import (
    HEADERS_DDL,
    ROWS_DDL,
    data_lines,
    describe_columns,
    headers,
    is_csv,
)
from meshwatch.session import run_concurrently
from meshwatch.sources import files
from meshwatch.sources.tables import UPLOAD_LINES, UPLOADS, read_output
from meshwatch.workspace import cached


def load_uploads(
    spark: SparkSession, uploads: str, lines: str, output: str
) -> DataFrame:
    """Ingest the rows of all CSV uploads and return a summary of the candidate target columns.

    Each call creates a directory ``output/run=<number>`` containing ``headers``, ``rows``, ``quarantine``
    (invalid lines) and ``refused`` (files without a .csv extension).
    """
    uploads_df = UPLOADS.read(spark, uploads)
    lines_df = UPLOAD_LINES.read(spark, lines)

    def read_headers(run_dir: str) -> DataFrame:
        return read_output(spark, f"{run_dir}/headers", HEADERS_DDL)

    def write_run(run_dir: str) -> None:
        headers(uploads_df, lines_df).write.parquet(f"{run_dir}/headers")
        with cached(data_lines(lines_df, read_headers(run_dir))) as parsed_df:
            tables = {
                "rows": parsed_df.where(isnull("reason")).select(
                    "upload_id", "line_no", "fields"
                ),
                "quarantine": parsed_df.where(isnotnull("reason")).select(
                    *lines_df.columns, "reason"
                ),
                "refused": uploads_df.where(~is_csv()),
            }
            run_concurrently(
                spark,
                [
                    partial(df.write.parquet, f"{run_dir}/{name}")
                    for name, df in tables.items()
                ],
            )

    run_dir = files.add_run(spark, output, write_run)
    return describe_columns(
        read_output(spark, f"{run_dir}/rows", ROWS_DDL), read_headers(run_dir)
    )


def export_upload(
    spark: SparkSession, loaded: str, upload_id: int, table: str
) -> DataFrame:
    """Export the numeric columns of a loaded upload as a Parquet table for feature selection.

    ``loaded`` is the output directory of ``load_uploads``. A column is kept if most of its values are
    numeric. If numeric columns share a name (case-insensitive), only the first is kept.
    """
    upload_filter = col("upload_id") == upload_id
    run_dir = files.latest_run_folder(spark, loaded)
    header_row = (
        read_output(spark, f"{run_dir}/headers", HEADERS_DDL)
        .where(upload_filter)
        .first()
    )
    if header_row is None or header_row.header is None:
        raise LookupError(f"upload {upload_id} was not loaded into {loaded}")
    rows_df = read_output(spark, f"{run_dir}/rows", ROWS_DDL).where(upload_filter)
    fields_df = rows_df.select(posexplode("fields").alias("index", "field"))
    is_mostly_numeric = 2 * count(as_decimal(col("field"))) > count("field")
    columns = {"row_id": col("line_no").alias("row_id")}
    for index, is_numeric in sorted(
        fields_df.groupBy("index").agg(is_mostly_numeric).collect()
    ):
        if is_numeric:
            name = header_row.header[index]
            columns.setdefault(
                name.lower(), as_decimal(col("fields")[index]).alias(name)
            )
    rows_df.select(*columns.values()).write.parquet(table)
    return spark.read.parquet(table)
