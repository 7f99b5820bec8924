"""Logistic regression whose result is a column expression, so that scoring is plain generated code."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.sources.scratch import materialize


def fit_logistic(cases: DataFrame, features: Sequence[Column]) -> Column:
    """Learn the probability of a hit from ``cases`` that count their ``trials`` and their ``hits``.

    Features should be of the order of 1. Their weights get a standard normal prior, which keeps the fit
    finite on few cases and fades on many. Without both outcomes there is only a smoothed overall share.
    """
    training = materialize(
        cases.select(
            F.array(*features).cast("array<double>").alias("x"), "trials", "hits"
        )
    )
    x = F.col("x")
    varies = F.array(
        *(F.min(x[place]) < F.max(x[place]) for place in range(len(features)))
    )
    trials, hits, varying = training.agg(
        F.zeroifnull(F.sum("trials")), F.zeroifnull(F.sum("hits")), varies
    ).first()
    # A constant feature tells nothing, and would make the equations singular.
    places = [place for place, useful in enumerate(varying) if useful]
    if hits in (0, trials) or not places:
        return F.lit((hits + 1) / (trials + 2))

    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="trials", regParam=1 / trials, tol=1e-3
    )
    vector = array_to_vector(F.array(*(x[place] for place in places))).alias("features")
    model = regression.fit(
        training.select(
            vector, (F.col("hits") / F.col("trials")).alias("label"), "trials"
        )
    )
    terms = (
        float(weight) * features[place]
        for weight, place in zip(model.coefficients, places, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def logit(share: Column) -> Column:
    """The logit of a share strictly between 0 and 1."""
    return F.log(share / (1 - share))
