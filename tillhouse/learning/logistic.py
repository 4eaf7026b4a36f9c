"""Logistic regression that returns a plain column expression, so scoring needs no model object."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, rint

from tillhouse.operators.grouping import count_occurrences
from tillhouse.sources.scratch import materialize, scratch_scope

# Features are log-scaled or binary, so quantization error at this resolution is negligible.
GRID_STEPS_PER_UNIT = 8
# Distributed floating-point sums vary slightly between runs. Rounding the weights makes scores reproducible.
WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    df: DataFrame, label: Column, features: Sequence[Column], untrained: Column
) -> Column:
    """Fit a model on `df` and return an expression for the probability of the boolean `label` given `features`.

    The input is scanned once to quantize the features and count the rows per bin. The solver then iterates over the
    weighted bins, whose number levels off as the data grows. If the data does not contain both classes, the
    fallback expression `untrained` is returned.
    """
    quantized = [
        (rint(x * GRID_STEPS_PER_UNIT) / GRID_STEPS_PER_UNIT).alias(f"x{i}")
        for i, x in enumerate(features)
    ]
    with scratch_scope(df.sparkSession):
        bins = materialize(
            count_occurrences(df, *quantized, label.cast("double").alias("label"))
        )
        if not bins.agg(F.min("label") < F.max("label")).first()[0]:
            return untrained
        training = bins.withColumn(
            "features", array_to_vector(array(*bins.columns[: len(features)]))
        )
        model = LogisticRegression(weightCol="copies", regParam=0.001, tol=1e-5).fit(
            training
        )
    intercept, *weights = (
        round(w, WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients.toArray().tolist())
    )
    return 1 / (
        1
        + exp(
            -sum(
                (weight * feature for weight, feature in zip(weights, features)),
                lit(intercept),
            )
        )
    )
