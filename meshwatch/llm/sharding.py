"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

The method follows Ugander and Backstrom (2013). No Python runs on the executors.
"""

import itertools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    log,
    log2,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from meshwatch.llm.frames import Store, salted_join, scratch_tables
from meshwatch.operators.ordering import Ordered
from meshwatch.session import get_shuffle_partitions
from meshwatch.workspace import materialize_as_parquet

MAX_SHARDS = 512

# Moves with a gain of one link are bucketed by the size of the group they join, all others by gain.
_GROUP_CLASSES, _GAIN_CLASSES = 4, 3
_QUOTA_CELLS = 1 << 17
_EDGES_PER_PART = 64


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_rounds: int = 10,
    slack: float = 0.0,
) -> DataFrame:
    """Assign ``shard`` and ``slot`` (contiguous from 0 per shard) to rows with ``doc_id`` and ``size``.

    ``links`` has ``doc_id`` and ``neighbour``; direction, duplicates and unknown endpoints are ignored.
    Linked documents start evenly distributed. Each of up to ``max_rounds`` rounds proposes moving them to
    the shard with most of their neighbours and accepts the highest-gain moves that fit within capacity.
    Small groups take priority over large ones, so a large duplicate cluster does not force them to split.
    Unlinked documents, which do not affect the edge cut, are then used to balance the shards.

    No shard exceeds the mean size by more than the fraction ``slack`` plus one document, so a group too
    large for a shard is split. If nearly all documents are linked, some slack is needed to allow any moves.
    A null size counts as 0. Rows with the same id move together, and rows with a null id have no links.
    All other columns are shuffled too, so it is best to join the text afterwards.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"there must be 1 to {MAX_SHARDS} shards")
    with scratch_tables() as store:
        sized_docs = docs.drop("shard", "slot").withColumn(
            "size", zeroifnull(col("size").cast("long"))
        )
        nodes = store(sized_docs.select("doc_id", "size", struct("*").alias("row")))
        directed_edges = links.select("doc_id", "neighbour").where(
            "doc_id != neighbour"
        )
        edges = store(
            directed_edges.union(
                directed_edges.select("neighbour", "doc_id")
            ).distinct()
        )
        total_size, max_size = (
            value or 0 for value in nodes.agg(F.sum("size"), F.max("size")).first()
        )

        degrees = edges.groupBy("doc_id").agg(F.count("*").alias("degree"))
        linked_nodes = store(
            nodes.groupBy("doc_id")
            .agg(F.sum("size").alias("size"))
            .join(degrees, "doc_id")
        )
        labels, edges = store(
            _assign_proportionally(linked_nodes, [1] * num_shards)
        ), store(_salt_edges(edges, linked_nodes))
        capacity = total_size / num_shards * (1 + slack) + max_size / 2
        labels, loads = _propagate_labels(
            labels, edges, num_shards, capacity, max_rounds, store
        )

        labelled_nodes = store(
            nodes.join(labels.select("doc_id", "shard"), "doc_id", "left")
        )
        unlinked_nodes = _assign_proportionally(
            labelled_nodes.where("shard IS NULL").drop("shard"),
            _shard_deficits(loads, total_size),
        )
        assignments = store(
            labelled_nodes.where("shard IS NOT NULL").unionByName(unlinked_nodes)
        )
        slots = _order_by_hash(assignments, "slot").running_sums(["shard"], slot=lit(1))
        return materialize_as_parquet(
            slots.select("row.*", "shard", (col("slot") - 1).alias("slot"))
        )


def write_shards(assignments: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Multiple tasks write each shard. Reading its files in filename order yields the rows in slot order.
    """
    partitioned = assignments.repartitionByRange(
        get_shuffle_partitions(assignments.sparkSession), "shard", "slot"
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _salt_edges(edges: DataFrame, linked_nodes: DataFrame) -> DataFrame:
    """Add the neighbour's degree as ``group`` and a salt that spreads its edges across tasks as ``part``."""
    neighbour_degrees = linked_nodes.selectExpr(
        "doc_id AS neighbour", "degree AS group"
    )
    edges_with_degree = salted_join(
        edges, neighbour_degrees, "neighbour", spread_by="doc_id"
    )
    return edges_with_degree.withColumn(
        "part", pmod(xxhash64("doc_id"), _salt_count(edges, "group"))
    )


def _salt_count(df: DataFrame, degree_col: str) -> Column:
    """Return the number of salt values for a document's edges. Its label is replicated once per salt."""
    return least(
        ceil(col(degree_col) / _EDGES_PER_PART),
        lit(get_shuffle_partitions(df.sparkSession)),
    )


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame,
    num_shards: int,
    capacity: float,
    max_rounds: int,
    store: Store,
) -> tuple[DataFrame, list[int]]:
    """Run label propagation and return the linked documents' final assignments and each shard's load."""
    shard_sizes = dict(labels.groupBy("shard").sum("size").collect())
    loads = [shard_sizes.get(shard, 0) for shard in range(num_shards)]
    tiebreak_buckets = max(
        _QUOTA_CELLS // (num_shards**2 * (_GROUP_CLASSES + _GAIN_CLASSES)), 1
    )
    for round_no in range(max_rounds):
        proposals = store(_propose_moves(labels, edges, round_no, tiebreak_buckets))
        grouped_moves = proposals.where("gain > 0").groupBy(
            "shard", "target", "priority", "waits"
        )
        moves = grouped_moves.agg(F.sum("size").alias("size")).collect()
        for deferred in (False, True):
            candidates = [move for move in moves if move.waits == deferred]
            cutoffs, loads = grant_moves(candidates, loads, capacity)
            if any(move.priority > cutoffs[move.target] for move in candidates):
                break
        else:
            break
        is_eligible = (col("gain") > 0) & (col("waits") == deferred)
        is_accepted = is_eligible & (col("priority") > get(lit(cutoffs), "target"))
        shard = when(is_accepted, col("target")).otherwise(col("shard"))
        labels = proposals.select("doc_id", "size", "degree", shard.alias("shard"))
    return labels, loads


def _propose_moves(
    labels: DataFrame, edges: DataFrame, round_no: int, tiebreak_buckets: int
) -> DataFrame:
    """Add each document's best ``target`` shard and the move's ``gain``, ``priority`` and deferral flag (``waits``).

    Neighbours moving simultaneously would only swap shards. To avoid this, the first round defers documents
    with the smallest id in their neighbourhood, and later rounds alternate between moves to higher and
    lower shards. Deferred moves are considered in the same round if no other move is accepted.
    """
    salts = explode(sequence(lit(0), _salt_count(labels, "degree") - 1))
    neighbour_labels = labels.select("doc_id", "shard", salts).toDF(
        "neighbour", "target", "part"
    )
    votes = edges.join(neighbour_labels, ["neighbour", "part"]).groupBy(
        "doc_id", "target"
    )
    vote_counts = votes.agg(
        F.count("*").alias("votes"),
        F.min("neighbour").alias("eldest"),
        F.min("group").alias("group"),
    )
    current_shard_votes = F.max(
        when(col("target") == col("shard"), col("votes")).otherwise(0)
    )
    tiebreaker = xxhash64("doc_id", "target", lit(round_no))
    best_moves = (
        labels.join(vote_counts, "doc_id", "left")
        .groupBy(*labels.columns)
        .agg(
            max_by("target", struct("votes", tiebreaker)).alias("target"),
            (F.max("votes") - current_shard_votes).alias("gain"),
            F.min("eldest").alias("eldest"),
            F.min("group").alias("group"),
        )
    )
    targets_higher_shard = col("target") > col("shard")
    may_move = (
        (targets_higher_shard if round_no % 2 else ~targets_higher_shard)
        if round_no
        else col("eldest") < col("doc_id")
    )
    gain_class = least(floor(log2("gain")), lit(_GAIN_CLASSES))
    group_class = least(floor(log(16.0, "group")), lit(_GROUP_CLASSES - 1))
    priority_class = (
        _GROUP_CLASSES - 1 + when(col("gain") > 1, gain_class).otherwise(-group_class)
    )
    return best_moves.withColumns(
        {
            "priority": priority_class * tiebreak_buckets
            + pmod(tiebreaker, lit(tiebreak_buckets)),
            "waits": ~may_move,
        }
    )


def grant_moves(
    moves: Sequence[Row], loads: Sequence[int], capacity: float
) -> tuple[list[int], list[int]]:
    """Return each shard's highest rejected priority (or -1) and its load after the accepted moves.

    Each row of ``moves`` holds the total ``size`` proposed from ``shard`` to ``target`` at one ``priority``.
    All moves are accepted initially, so outgoing moves free capacity for incoming ones. An overloaded shard
    then reverts its lowest-priority incoming moves, which may in turn overload their source shards.
    """
    new_loads = list(loads)
    cutoffs = [-1] * len(loads)
    incoming = defaultdict(list)
    for move in sorted(moves, key=lambda move: -move.priority):
        incoming[move.target].append(move)
        new_loads[move.shard] -= move.size
        new_loads[move.target] += move.size
    while overloaded := [
        shard
        for shard, load in enumerate(loads)
        if new_loads[shard] > max(capacity, load)
    ]:
        for shard in overloaded:
            cutoffs[shard] = incoming[shard][-1].priority
            while incoming[shard] and incoming[shard][-1].priority == cutoffs[shard]:
                move = incoming[shard].pop()
                new_loads[move.shard] += move.size
                new_loads[shard] -= move.size
    return cutoffs, new_loads


def _shard_deficits(loads: Sequence[int], total_size: int) -> list[float]:
    """Return the size to add to each shard to distribute ``total_size`` as evenly as current loads allow."""
    unassigned_size = total_size - sum(loads)
    cumulative_loads = enumerate(itertools.accumulate(sorted(loads)), 1)
    target_load = min(
        (cumulative_load + unassigned_size) / count
        for count, cumulative_load in cumulative_loads
    )
    return [max(target_load - load, 0) for load in loads]


def _assign_proportionally(nodes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Split hash-ordered documents into shards sized by ``weights``, using each one's cumulative size midpoint."""
    boundaries = [end / (sum(weights) or 1) for end in itertools.accumulate(weights)][
        :-1
    ]
    cumulative_sizes = _order_by_hash(nodes, "shard").running_sums([], end=col("size"))
    midpoint = try_divide(col("end") - col("size") / 2, col("end_total"))
    crossed_boundaries = F.filter(
        lit(boundaries).cast("array<double>"), lambda boundary: boundary <= midpoint
    )
    return cumulative_sizes.select(
        *nodes.columns, size(crossed_boundaries).alias("shard")
    )


def _order_by_hash(nodes: DataFrame, salt: str) -> Ordered:
    return Ordered.by_hash(
        nodes.withColumn("lot", xxhash64("doc_id", lit(salt))), "lot"
    )
