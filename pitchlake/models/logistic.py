"""Shared logic for binary classifiers: fit on the training period, persist, and score with the saved model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.models.holdout import split_by_date
from pitchlake.sources.scratch import materialize
from pitchlake.sources.warehouse import Warehouse

# Clip probabilities this far from 0 and 1 so that one confident misprediction cannot dominate the log loss.
_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression of the boolean column ``label`` on ``features``, which are named SQL expressions.

    Features are scaled so that 0 is a typical value, and nulls are imputed as 0.
    """

    label: str
    features: Mapping[str, str]
    penalty: float = 0.0

    def fit(self, examples: DataFrame, model_store: Warehouse) -> None:
        """Fit on the examples and publish the result as a new model version."""
        # One all-zero example per class acts as a weak prior that keeps the fit well-defined when data is scarce.
        prior_df = examples.sparkSession.range(2, numPartitions=1).select(
            F.col("id").cast("double").alias("label"),
            F.array_repeat(F.lit(0.0), len(self.features)).alias("inputs"),
        )
        train_df = examples.selectExpr(
            f"double({self.label}) AS label", f"{self._inputs} AS inputs"
        )
        # Materialize the input because the estimator plans its query several times.
        features_df = (
            materialize(train_df)
            .union(prior_df)
            .withColumn("features", array_to_vector("inputs"))
        )
        path = model_store.new_folder(self.label)
        LogisticRegression(regParam=self.penalty, tol=1e-5).fit(features_df).save(path)
        model_store.notes[self.label] = {"path": path, "inputs": self._inputs}
        model_store.publish()

    def score(self, df: DataFrame, model_store: Warehouse) -> DataFrame:
        """Add the ``probability`` predicted by the saved model."""
        metadata = model_store.notes[self.label]
        if metadata["inputs"] != self._inputs:
            raise ValueError(
                f"the model in {model_store.root} was fitted on other features"
            )
        model = LogisticRegressionModel.load(metadata["path"]).setProbabilityCol(
            "chances"
        )
        predictions = model.transform(
            df.withColumn("features", array_to_vector(F.expr(self._inputs)))
        )
        probability = vector_to_array("chances")[1]
        clipped = F.least(
            F.greatest(probability, F.lit(_MIN_PROBABILITY)),
            F.lit(1 - _MIN_PROBABILITY),
        )
        return predictions.select(*df.columns, clipped.alias("probability"))

    def backtest(
        self, examples: DataFrame, train_before: date, model_dir: str | None
    ) -> DataFrame:
        """Fit on games before ``train_before`` and score games on or after that date."""
        train_df, holdout_df = split_by_date(examples, train_before)
        model_store = Warehouse(examples.sparkSession, model_dir)
        self.fit(train_df, model_store)
        return self.score(holdout_df, model_store.reopened())

    @property
    def _inputs(self) -> str:
        return f"array({', '.join(f'nvl(double({feature}), 0D)' for feature in self.features.values())})"
