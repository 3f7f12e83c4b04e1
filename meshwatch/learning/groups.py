"""Train and apply separate models for each client, topic or epoch.

The training strategy depends on group size. Each small group is trained within a single task, regardless
of the number of groups. A larger group's forest is split across several tasks, and a group too large
for one task uses distributed training. All three strategies produce the same model.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    xxhash64,
)

from meshwatch.functions.scores import confusion_counts
from meshwatch.learning.ensemble import (
    MODEL_DDL,
    Ensemble,
    create_model_df,
    predict_from_rows,
)
from meshwatch.learning.examples import Examples
from meshwatch.learning.recipes import RECIPES, get_recipes
from meshwatch.learning.training_set import Learner, task_row_limit, train
from meshwatch.operators.partials import to_matrix
from meshwatch.session import ship_package, get_shuffle_partitions
from meshwatch.sources.tables import arrow_schema, large_row_writer, read_output
from meshwatch.workspace import cached, materialize, scratch_folder

_ROWS_PER_PIECE = 25_000
# Capped because each model chunk needs a full copy of its group's rows.
_MAX_MODEL_CHUNKS = 8
_SCORED_PER_TASK = 25_000
# Size each slice to score at least one row per this many replicated model nodes.
_NODES_PER_SCORED_ROW = 64


def train_by_group(
    rows: DataFrame,
    keys: list[str],
    get_features: Callable[..., Sequence[str]],
    model_names: Iterable[str],
    folder: str,
) -> DataFrame:
    """Train the named recipes on each group's stored examples and write the models to a new ``folder``.

    Returns the grouping keys, ``train_rows`` and the model columns. A forest may span several rows.
    ``get_features(*key)`` must return a group's feature names.
    """
    spark = rows.sparkSession
    names = list(model_names)
    ship_package(spark)
    schema = f"{_nullable_ddl(rows.select(*keys))}, train_rows bigint, {MODEL_DDL}"
    pa_schema = arrow_schema(schema)
    recipes = get_recipes(spark)

    def serialize_model(
        key: Sequence, num_rows: int, model: Ensemble
    ) -> Iterator[dict]:
        metadata = {
            name: [value]
            for name, value in zip((*keys, "train_rows"), (*key, num_rows))
        }
        return (metadata | row for row in model.to_rows())

    def train_chunk(chunk_key: tuple, examples: pa.Table) -> pa.Table:
        *key, name, chunk_index, num_chunks = (scalar.as_py() for scalar in chunk_key)
        learner = Learner.in_task(examples, get_features(*key), recipes)
        model_rows = serialize_model(
            key,
            examples.num_rows,
            _fit_model_chunk(learner, name, chunk_index, num_chunks),
        )
        return pa.concat_tables(pa.table(row, pa_schema) for row in model_rows)

    def train_small_groups(sizes_df: DataFrame) -> None:
        chunk_cols = [*keys, "model_name", "piece", "pieces"]
        df = _replicate_per_chunk(rows.join(sizes_df, keys), names).repartition(
            2 * get_shuffle_partitions(spark), *chunk_cols
        )
        large_row_writer(
            df.groupBy(*chunk_cols).applyInArrow(train_chunk, schema)
        ).parquet(f"{folder}/small")

    def train_large_group(staging_dir: str, group_id: int, num_rows: int, *key) -> None:
        examples = Examples(
            spark.read.parquet(f"{staging_dir}/group_no={group_id}"),
            tuple(get_features(*key)),
        )
        model_rows = (
            row
            for model in train(examples, *names)
            for row in serialize_model(key, num_rows, model)
        )
        large_row_writer(create_model_df(spark, model_rows, schema)).parquet(
            f"{folder}/large-{group_id}"
        )

    agg_exprs = count("*").alias("size"), F.max(size("features")).alias("width")
    with cached(rows.groupBy(*keys).agg(*agg_exprs)) as sizes_df, scratch_folder(
        spark, "groups"
    ) as staging_dir:
        max_size, num_features = (
            sizes_df.agg(F.max("size"), F.max("width")).fillna(0).first()
        )
        row_limit = task_row_limit(spark, num_features)
        train_small_groups(sizes_df.where(col("size") <= row_limit))
        if max_size > row_limit:
            group_id = monotonically_increasing_id().alias("group_no")
            large_df = materialize(
                sizes_df.where(col("size") > row_limit).select(group_id, "size", *keys)
            )
            rows.join(large_df, keys).hint("rebalance", "group_no").write.partitionBy(
                "group_no"
            ).parquet(staging_dir)
            # Train sequentially: each group uses the whole cluster, and the driver holds only one group's models.
            for group in large_df.collect():
                train_large_group(staging_dir, *group)
    return read_output(spark, folder, schema)


def _replicate_per_chunk(df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Replicate each example once per chunk of each of its group's models."""

    def build_model_spec(name: str):
        max_chunks = (
            1
            if RECIPES[name].sequential
            else min(RECIPES[name].trees, _MAX_MODEL_CHUNKS)
        )
        num_chunks = least(ceil(col("size") / _ROWS_PER_PIECE), lit(max_chunks))
        return struct(lit(name).alias("model_name"), num_chunks.alias("pieces"))

    per_model_df = df.select(
        "*", inline(array(*map(build_model_spec, model_names)))
    ).drop("size", "width")
    return per_model_df.withColumn("piece", expr("explode(sequence(0, pieces - 1))"))


def _fit_model_chunk(
    learner: Learner, model_name: str, chunk_index: int, pieces: int
) -> Ensemble:
    fit = learner.fit(model_name)
    if pieces == 1:
        return learner.models([fit])[0]
    tree_ranges = [
        range(tree, tree + 1) for tree in range(chunk_index, fit.recipe.trees, pieces)
    ]
    return learner.model(fit, learner.trainer.train_parts(fit, tree_ranges))


def score_by_group(rows: DataFrame, models_df: DataFrame, keys: list[str]) -> DataFrame:
    """Score stored rows with every model for their group. The prediction is null if the group has no model.

    Replaces ``features`` with ``model_name``, ``train_rows`` and ``prediction``. Rows and models are
    cogrouped in a shuffle because the total model size grows with the number of groups. Large groups
    are salted into slices, and their models are replicated to each slice. Larger models use larger
    slices, so the replicated data grows at most linearly with the row count.
    """
    spark = rows.sparkSession
    passthrough_df = rows.drop("features")
    ship_package(spark)
    slice_counts_df = _slice_counts(rows, models_df, keys)
    salted_df = rows.join(slice_counts_df, keys).withColumn(
        "slice", pmod(xxhash64("row_id"), "slices")
    )
    slice_ids = expr("explode(sequence(0, copies - 1))")
    replicated_df = models_df.join(
        slice_counts_df.toDF(*keys, "copies"), keys
    ).withColumn("slice", slice_ids)
    schema = f"{_nullable_ddl(passthrough_df)}, model_name string, train_rows bigint, prediction int"
    pa_schema = arrow_schema(schema)
    passthrough_cols = passthrough_df.columns

    def score_slice(batch: pa.Table, models: pa.Table) -> pa.Table:
        def build_result(name: str | None, train_rows: int, predictions) -> pa.Table:
            metadata = pa.repeat(name, batch.num_rows), pa.repeat(
                train_rows, batch.num_rows
            )
            return pa.table(
                [*batch.select(passthrough_cols).columns, *metadata, predictions],
                schema=pa_schema,
            )

        if not models.num_rows or not batch.num_rows:
            return build_result(None, 0, pa.nulls(batch.num_rows))
        results = []
        feature_matrix = to_matrix(batch["features"])
        names = models["model_name"].to_pylist()
        for name in dict.fromkeys(names):
            model_rows = pa.concat_tables(
                models.slice(i, 1)
                for i, row_name in enumerate(names)
                if row_name == name
            )
            probabilities = predict_from_rows(model_rows, feature_matrix)
            results.append(
                build_result(
                    name,
                    models["train_rows"][0].as_py(),
                    (probabilities > 0.5).astype(int),
                )
            )
        return pa.concat_tables(results)

    def group_by_slice(df: DataFrame):
        return df.repartition(get_shuffle_partitions(spark), *keys, "slice").groupBy(
            *keys, "slice"
        )

    return (
        group_by_slice(salted_df)
        .cogroup(group_by_slice(replicated_df))
        .applyInArrow(score_slice, schema)
    )


def _slice_counts(rows: DataFrame, models_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the number of ``slices`` to split each group into for scoring."""
    node_counts_df = models_df.groupBy(*keys).agg(F.sum(size("left")).alias("nodes"))
    rows_per_slice = greatest(
        lit(_SCORED_PER_TASK), col("nodes") / _NODES_PER_SCORED_ROW
    )
    sizes_df = rows.groupBy(*keys).count().join(node_counts_df, keys, "left")
    return sizes_df.select(*keys, ceil(col("count") / rows_per_slice).alias("slices"))


def confusion_by_group(
    rows: DataFrame, models_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return confusion matrix counts and ``training_seconds`` for each group and model."""
    join_keys = [*keys, "model_name"]
    counts_df = (
        score_by_group(rows, models_df, keys)
        .groupBy(*join_keys)
        .agg(*confusion_counts())
    )
    return counts_df.join(
        models_df.groupBy(*join_keys).agg(
            F.sum("training_seconds").alias("training_seconds")
        ),
        join_keys,
    )


def _nullable_ddl(rows: DataFrame) -> str:
    return rows.schema.toNullable().toDDL()
