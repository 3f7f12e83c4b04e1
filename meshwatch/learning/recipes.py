"""Registry of the tree model configurations (recipes) that the jobs train.

A recipe separates split selection from data aggregation. Its ``grow`` generator selects splits: it yields
tree updates and a request, and receives the response. Its ``tally`` aggregator applies those updates to
one block of rows and responds with a histogram. Responses are additive across blocks, so a trainer can
distribute the blocks in any way.
"""

from dataclasses import replace

from pyspark.sql import SparkSession

from meshwatch.learning.boosting import Boosting
from meshwatch.learning.forest import Forest
from meshwatch.session import MIN_LEAF_SHARE

Recipe = Forest | Boosting

# The five candidate detectors for deployment, with 100 trees each.
ENSEMBLES: dict[str, Recipe] = {
    "RandomForest": Forest(),
    "ExtraTrees": Forest(bootstrap=False, random_cuts=True),
    "GradientBoosting": Boosting(
        max_depth=3, min_rows=1, min_curvature=0.0, second_order=False
    ),
    "RegularizedBoosting": Boosting(
        rate=0.3, max_depth=6, max_leaves=64, min_rows=1, min_curvature=1.0, l2=1.0
    ),
    "LeafwiseBoosting": Boosting(),
}

RECIPES: dict[str, Recipe] = ENSEMBLES | {
    "DecisionTree": Forest(trees=1, bootstrap=False, random_features=False),
    "BatchBoosting": Boosting(rate=0.05, feature_share=0.9, row_share=0.8),
    "BoostedRegressor": Boosting(regression=True),
}


def get_recipes(spark: SparkSession) -> dict[str, Recipe]:
    """Return all recipes, applying the session's ``MIN_LEAF_SHARE`` setting to the forests."""
    min_leaf_share = float(spark.conf.get(MIN_LEAF_SHARE, str(Forest.min_leaf_share)))
    return {
        name: (
            replace(recipe, min_leaf_share=min_leaf_share)
            if isinstance(recipe, Forest)
            else recipe
        )
        for name, recipe in RECIPES.items()
    }
