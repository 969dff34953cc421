"""Examples and features shared by the models that look one stop ahead."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tramlake.operators.joins import join_summary
from tramlake.runtime import materialize_and_count

# A key's own history counts fully only once it has many more examples than this.
_PRIOR_EXAMPLES = 10


def split_by_time(hops: DataFrame, cutoff: date) -> tuple[DataFrame, int]:
    """Mark hops between arrivals as ``training`` or not, and count the former.

    Training hops end before ``cutoff`` and the others start from then on. A hop across the
    cutoff belongs to neither.
    """
    moment = f"TIMESTAMP_NTZ '{cutoff}'"
    examples = hops.filter(
        f"next.timestamp < {moment} OR timestamp >= {moment}"
    ).selectExpr(
        "*",
        f"next.timestamp < {moment} AS training",
        "next.stop_sequence AS to_sequence",
        "bigint(next.stop_sequence) - stop_sequence AS sequence_gap",
        "hour(timestamp) AS hour",
        "weekday(CAST(timestamp AS date)) >= 5 AS weekend",
    )
    return materialize_and_count(examples, "training", "examples")


def with_target_effects(
    examples: DataFrame, effects: Mapping[str, tuple[str, Sequence[str]]]
) -> DataFrame:
    """Add, for each name, how far a target's training mean for some keys is from its overall mean.

    ``effects`` maps a new column's name to its target column and key columns. Rare keys are
    shrunk towards 0. A training example is left out of its own mean, so that a model fitted on
    these columns trusts them no more than they deserve on new examples.
    """
    training = examples.filter("training")
    targets = list(dict.fromkeys(target for target, _ in effects.values()))
    means = training.selectExpr(
        *(f"coalesce(avg({target}), 0)" for target in targets)
    ).first()

    joined, columns = examples, []
    for name, (target, keys) in effects.items():
        excess = f"{target} - ({means[targets.index(target)]}D)"
        history = training.groupBy(
            expr(f"struct({', '.join(keys)}) AS {name}_key")
        ).agg(
            expr(f"sum({excess}) AS {name}_sum"),
            expr(f"count({target}) AS {name}_count"),
        )
        same_keys = expr(f"struct({', '.join(keys)}) = {name}_key")
        joined = join_summary(joined, history, same_keys, "left")
        counted = f"training AND {target} IS NOT NULL"
        others_sum = f"{name}_sum - if({counted}, {excess}, 0)"
        others_count = f"{name}_count - int({counted}) + {_PRIOR_EXAMPLES}"
        columns.append(f"coalesce(({others_sum}) / ({others_count}), 0) AS {name}")
    return joined.selectExpr(*examples.columns, *columns)


def _to_numeric_exprs(features: Sequence[str]) -> list[str]:
    return [f"coalesce(double({feature}), 0)" for feature in features]


def feature_vector(features: Sequence[str]) -> Column:
    """SQL expressions as an MLlib vector, with 0 for what is unknown."""
    return array_to_vector(expr(f"array({', '.join(_to_numeric_exprs(features))})"))


def fit_linear_score(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> str:
    """Fit a linear model to the training examples' ``label``, and spell its score as SQL.

    Scoring by a plain expression stays in generated code and ships no model to the executors.
    """
    vector = feature_vector(features).alias("features")
    training = examples.filter("training").select("label", vector).persist()
    try:
        model = estimator.fit(training)
    finally:
        training.unpersist()
    weights = model.coefficients.toArray().tolist()
    terms = (
        f"{weight}D * {number}"
        for weight, number in zip(weights, _to_numeric_exprs(features))
    )
    return " + ".join([f"double('{model.intercept}')", *terms])
