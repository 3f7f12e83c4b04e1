"""Join and grouping helpers that avoid shuffling document text and mitigate key skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from meshwatch.session import get_shuffle_partitions
from meshwatch.workspace import scratch_table

Store = Callable[[DataFrame], DataFrame]

WHITESPACE = r"[\x20\x09-\x0D]"

_SALT = "_salt"
_MAX_FILTER_WORDS = 1 << 21
_HOT_KEYS_PER_PARTITION = 4
_MAX_HOT_KEYS = 1 << 16
_ROWS_PER_REPLICA = 64


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_utf8_bytes(column: str) -> Column:
    """Like ``utf8_bytes``, but replace invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(utf8_bytes(column).cast("string")).cast("binary")


def explode_chunk_indices(column: str, chunk_size: int) -> Column:
    """Emit one index per ``chunk_size``-byte chunk of a binary column. An empty value yields one row."""
    last_index = floor(greatest(length(column) - 1, lit(0)) / chunk_size)
    return explode(sequence(lit(0), last_index.cast("int")))


@contextmanager
def scratch_tables() -> Iterator[Store]:
    """Yield a function that materializes DataFrames as scratch tables in shared storage, dropped on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(scratch_table(df))


def split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer key may be in ``ids`` and the rest, including null keys.

    ``ids`` should be materialized. Only the first result needs to be shuffled for a join with it.
    Membership is tested with a blocked Bloom filter, broadcast as at most ``_MAX_FILTER_WORDS``
    64-bit words; beyond that size, more ids only raise the false positive rate.
    """
    num_words = min(ids.count() // 2 + 1, _MAX_FILTER_WORDS)

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        key_hash = xxhash64(value.cast("long"))
        bit_positions = [
            shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        first, second, third = (
            call_function("shiftleft", lit(1).cast("long"), pos)
            for pos in bit_positions
        )
        return pmod(shiftright(key_hash, 18), lit(num_words)), first.bitwiseOR(
            second
        ).bitwiseOR(third)

    word_index, mask = get_word_and_mask(col(key))
    bloom = broadcast(
        ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    word_index, mask = get_word_and_mask(df[key])
    might_contain = (
        df[key].isNotNull()
        & (word_index == bloom["word"])
        & (bloom["bits"].bitwiseAND(mask) == mask)
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the materialized table ``ids``."""
    return filtering_join(split_by_bloom_filter(docs, ids)[0], ids, "left_semi")


def exclude_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows whose key is not in the materialized table ``ids``."""
    candidates, unmatched = split_by_bloom_filter(df, ids, key)
    return unmatched.union(filtering_join(candidates, ids, "left_anti", key))


def filtering_join(
    df: DataFrame, ids: DataFrame, how: str, key: str = "doc_id"
) -> DataFrame:
    """Apply a semi or anti join, preserving column order."""
    join_keys = ids.select(col(key).alias("listed"))
    return df.join(join_keys, df[key] == join_keys["listed"], how)


def salted_join(
    left: DataFrame, right: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join on ``key``, salting hot keys in ``left`` by ``spread_by`` and replicating their matches in ``right``."""
    key_counts = left.groupBy(key).agg(count("*").alias("group_size"))
    salts_per_key = least(
        ceil(col("group_size") / _ROWS_PER_REPLICA),
        lit(get_shuffle_partitions(left.sparkSession)),
    )
    hot_keys = _broadcast_largest_groups(
        key_counts.withColumn(_SALT, salts_per_key), key
    ).select(key, _SALT)
    num_salts = coalesce(_SALT, lit(1))
    salted = left.join(hot_keys, key, "left").withColumn(
        _SALT, pmod(xxhash64(spread_by), num_salts)
    )
    replicated = right.join(hot_keys, key, "left").withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def join_groups(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to a narrow materialized table with ``group_size``. Rows with hot keys are not shuffled."""
    hot_groups = _broadcast_largest_groups(groups, key)
    return df.join(hot_groups, key).unionByName(
        df.join(hot_groups, key, "left_anti").join(groups, key)
    )


def _broadcast_largest_groups(groups: DataFrame, key: str) -> DataFrame:
    """Broadcast the top N groups by size. Each remaining group fills at most a fraction of a partition."""
    num_hot_keys = min(
        _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(groups.sparkSession),
        _MAX_HOT_KEYS,
    )
    return broadcast(groups.orderBy(desc("group_size"), key).limit(num_hot_keys))


def with_group_leaders(
    df: DataFrame, keys: Sequence[str], rank: Column | None = None
) -> DataFrame:
    """Replace ``keys`` with ``group_size`` and ``leader``, the group's first ``doc_id`` by rank, then id.

    Aggregates in two stages to mitigate skew: each group is salted into subgroups, and only one row
    per subgroup enters the final aggregation.
    """
    sort_key = struct((lit(0) if rank is None else rank).alias("rank"), "doc_id")
    salted_window = Window.partitionBy(*keys, _SALT).orderBy(sort_key)
    unbounded_window = salted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    salt = pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(df.sparkSession)))
    salted = df.withColumn(_SALT, salt).withColumns(
        {
            "_best": F.first(sort_key).over(unbounded_window),
            "_rows": count("*").over(unbounded_window),
            "_place": row_number().over(salted_window),
        }
    )
    salted = salted.withColumn(
        "_part", struct("_best.doc_id", xxhash64(*keys).alias("group"))
    )
    group_window = Window.partitionBy(*keys)
    group_stats = salted.where("_place = 1").select(
        "_part",
        F.min("_best").over(group_window)["doc_id"].alias("leader"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    non_key_columns = [name for name in df.columns if name not in keys]
    return salted.join(group_stats, "_part").select(
        *non_key_columns, "leader", "group_size"
    )
