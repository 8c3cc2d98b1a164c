"""Train and persist linear models on hashed features."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Feature hashing keeps the model size fixed regardless of provider and code cardinality, and
# handles null and unseen values.
NUM_HASHED_FEATURES = 2**15
# L2 (ridge) penalty, expressed as the number of pseudo-observations shrinking each category toward the mean.
PRIOR_SAMPLE_SIZE = 25
MAX_ITERATIONS = 30


def train(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    feature_columns: Sequence[str],
    model_path: str,
) -> PipelineModel | None:
    """Fit a pipeline to the ``label`` column, save it to ``model_path``, and return the reloaded model.

    ``model_path`` must not already exist. Returns None if ``training_df`` is empty.
    """
    row_count = training_df.count()
    if not row_count:
        log.warning(
            "there are no training cases for %s; every prediction will be a fixed default",
            model_path,
        )
        return None
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    estimator.setParams(
        regParam=PRIOR_SAMPLE_SIZE / row_count,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    Pipeline(stages=[hasher, estimator]).fit(training_df).save(model_path)
    return PipelineModel.load(model_path)
