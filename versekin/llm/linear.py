"""Full-batch logistic regression shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from versekin.llm.rows import stage_and_count

_ROWS_PER_TASK = 100_000
_MAX_ITERATIONS = 60
_TOLERANCE = 1e-4


def fit_logistic(
    train_df: DataFrame, l2_penalty: float, intercept: bool
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on (features, label) rows and return the weights and intercept.

    Minimizes the total logistic loss plus ``l2_penalty`` times half the sum of squared weights.
    Each solver step makes one pass over the data and collects only a gradient to the driver.
    """
    train_df, n_rows = stage_and_count(train_df.select("features", "label"))
    model = LogisticRegression(
        regParam=l2_penalty / n_rows,
        fitIntercept=intercept,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    ).fit(train_df.coalesce(1 + n_rows // _ROWS_PER_TASK))
    return model.coefficients.toArray(), model.intercept


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability with the logistic function."""
    return 1 / (1 + exp(-log_odds))
