"""Linear and logistic regression models fitted with Spark ML on data pooled across stations."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from freshet.functions.units import is_finite
from freshet.sources.locations import Location


@dataclass(frozen=True)
class PooledModel:
    """A regression model whose ``features`` map SQL expressions to prior coefficients.

    The prior is added to the training data as weighted pseudo-observations, equivalent to
    ``prior_rows`` examples per feature. Real data dominates as it accumulates, while a new network
    without verified forecasts still gets a reasonable model.
    """

    name: str
    features: dict[str, float]
    prior_rows: float
    logistic: bool = False

    def train(self, df: DataFrame, label: str, weight: str, folder: Location) -> None:
        """Fit the model to ``label`` and save its coefficients in ``folder``."""
        examples = (
            df.selectExpr(
                f"CAST(array({', '.join(self.features)}) AS ARRAY<DOUBLE>) AS features",
                f"double({label}) AS label",
                f"double({weight}) AS weight",
            )
            .filter(
                f"forall(concat(features, array(label, weight)), v -> {is_finite('v')})"
            )
            .unionByName(self._prior(df.sparkSession))
            .withColumn("features", array_to_vector("features"))
        )
        estimator = (
            LogisticRegression() if self.logistic else LinearRegression(solver="normal")
        )
        model = estimator.setFitIntercept(False).setWeightCol("weight").fit(examples)
        # Round for reproducibility, since the last digits depend on task completion order.
        coefs = model.coefficients.toArray().round(6).tolist()
        folder.create_text(
            self._file, json.dumps(dict(zip(self.features, coefs)), indent=2)
        )

    def is_trained(self, folder: Location) -> bool:
        """Check whether this model has been saved in ``folder``."""
        return folder.exists(self._file)

    def prediction(self, folder: Location) -> str:
        """Load the saved model as a SQL expression, so scoring runs in Spark's generated code."""
        coefs = json.loads(folder.read_text(self._file))
        score = " + ".join(
            f"{float(coefs[feature])}D * ({feature})" for feature in self.features
        )
        return f"(1 / (1 + exp(-({score}))))" if self.logistic else f"({score})"

    @property
    def _file(self) -> str:
        return f"{self.name}.json"

    def _prior(self, spark: SparkSession) -> DataFrame:
        """Build pseudo-observations at +/- each unit vector, labelled by the prior coefficients."""
        unit_vectors = np.eye(len(self.features))
        points = np.vstack([unit_vectors, -unit_vectors])
        labels = points @ np.array(list(self.features.values()))
        weights = np.full(len(points), self.prior_rows / 2)
        if self.logistic:
            probabilities = 1 / (1 + np.exp(-labels))
            weights = np.concatenate(
                [weights * probabilities, weights * (1 - probabilities)]
            )
            points, labels = np.vstack([points, points]), np.repeat(
                [1.0, 0.0], len(points)
            )
        columns = {"features": list(points), "label": labels, "weight": weights}
        return spark.createDataFrame(pa.table(columns))
