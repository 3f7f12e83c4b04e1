"""Jobs that build the training table and sensor record shards from the raw dataset."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, get, lit, pmod, shiftright

from meshwatch.operators import ordering, sampling
from meshwatch.records import RECORD_COLUMNS, RECORD_KEYS
from meshwatch.sources.csv_files import read_csv, read_readings, write_csv

# These columns identify a reading's source and time, so they must not be used as features.
NON_TRAINING_FIELDS = ("reported_at", "ip_address", "node_id")

# One in five records in a shard pings one of these addresses; the rest ping a random address.
FIXED_ADDRESSES = ("192.168.1.100", "192.168.1.1", "192.168.1.2", "10.0.0.5")
_FIXED_ADDRESS_ONE_IN = 5

SHARDS = 5


def build_training_table(spark: SparkSession, raw: str, processed: str) -> DataFrame:
    """Write the readings without time, address and node id as CSV to ``processed/training_table``.

    Returns the table as it reads back. Earlier output is replaced.
    """
    readings = read_readings(spark, raw)
    if missing := [
        name for name in NON_TRAINING_FIELDS if name not in readings.columns
    ]:
        raise ValueError(f"{raw} is not a raw data set: it lacks {', '.join(missing)}")
    training_df = readings.drop(*NON_TRAINING_FIELDS)
    path = f"{processed}/training_table"
    write_csv(training_df, path)
    return read_csv(spark, path, training_df.schema.toNullable().toDDL())


def shard_dataset(
    spark: SparkSession,
    raw: str,
    output: str,
    shards: int = SHARDS,
    seed: int = sampling.SEED,
) -> DataFrame:
    """Write the readings as sensor records in equal-sized, contiguous CSV shards to ``output/shards``.

    Trailing remainder rows are dropped. Returns the records with their shard number.
    """
    readings = read_readings(spark, raw)
    _, predicates = ordering.build_first_k_predicates(
        readings,
        col("row_id"),
        lambda count: [count // shards * (n + 1) for n in range(shards)],
    )
    new_columns = {
        "shard": ordering.assign_bucket(predicates),
        "sensor_id": col("node_id"),
        "pinged_ip": _random_ping_address(seed),
    }
    records = (
        readings.where(predicates[-1])
        .withColumns(new_columns)
        .select("row_id", "shard", *RECORD_COLUMNS)
    )
    sorted_df = (
        records.orderBy("shard", "row_id").drop("row_id").toDF("shard", *RECORD_KEYS)
    )
    write_csv(sorted_df, f"{output}/shards", "shard")
    return records


def _random_ping_address(seed: int) -> Column:
    index = pmod(
        sampling.random_key("ping", seed),
        lit(_FIXED_ADDRESS_ONE_IN * len(FIXED_ADDRESSES)),
    )
    bits = sampling.random_key("address", seed)
    octets = (
        shiftright(bits, shift).bitwiseAND(255).cast("string")
        for shift in (24, 16, 8, 0)
    )
    return coalesce(
        get(lit(list(FIXED_ADDRESSES)), index.cast("int")), concat_ws(".", *octets)
    )
