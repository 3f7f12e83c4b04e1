"""Compare distributed running aggregates and rank cutoffs with plain Python results."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, lit

from meshwatch.operators import ordering
from meshwatch.session import RANGE_ROWS
from meshwatch.sources.tables import create_small_df

RNG = np.random.default_rng(1)
ID_SETS = {
    "none": [],
    "dense": list(range(5, 3005)),
    "hashes": RNG.integers(-(2**63), 2**63 - 1, 3000).tolist(),
    "clumped": [
        -(2**63),
        -1,
        2**63 - 1,
        *range(0, 6000, 3),
        *(2**40 + n**3 for n in range(500)),
    ],
}


@pytest.mark.parametrize("name", ID_SETS)
def test_first_k_predicates_select_exact_row_counts(spark, name):
    ids = ID_SETS[name]
    df = create_small_df(spark, [(value,) for value in ids], "id bigint").repartition(3)
    sizes = [0, 1, 2, 777, 2222, len(ids), len(ids) + 5]
    count, predicates = ordering.build_first_k_predicates(
        df, col("id"), lambda _: sizes
    )
    assert count == len(ids)
    assert list(df.agg(*map(count_if, predicates)).first()) == [
        min(size, count) for size in sizes
    ]


def test_running_aggregates_split_hot_key_across_ranges(spark, setting):
    setting(RANGE_ROWS, 100)
    ids = np.unique(RNG.integers(0, 2**55, 1000)).tolist()
    data = [
        (i, "hot" if n % 3 else f"key{n % 7}", int(RNG.integers(100 + n)))
        for n, i in enumerate(ids)
    ]
    ordered = ordering.Ordered.by_id(
        create_small_df(spark, data[::-1], "id bigint, k string, v int"), "id"
    )
    with_positions = replace(ordered, rows=ordered.running_sums(["k"], position=lit(1)))
    result = sorted(
        with_positions.running_max(["k"], "v", "peak").collect(), key=lambda row: row.id
    )

    count_by_key = Counter()
    max_by_key = Counter()
    expected = []
    for _, key, value in data:
        count_by_key[key] += 1
        max_by_key[key] = max(max_by_key[key], value)
        expected.append((count_by_key[key], max_by_key[key]))
    assert [(row.position, row.peak) for row in result] == expected
    assert ordered.ranges == 10
    assert max(Counter(row[ordering.RANGE] for row in result).values()) <= 125
