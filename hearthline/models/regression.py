"""Generalized linear model shared by the prediction and forecasting modules."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat_ws, count, lit

from hearthline.sources.folders import materialized

_WHOLE_VOCABULARY = 2**31 - 1
_DEFAULT_PREDICTION = {"binomial": 0.5, "gaussian": 0.0, "poisson": 0.0}


@dataclass(frozen=True)
class Regression:
    """A model of `label` from categorical features (null is its own category) and non-null numeric features.

    Examples with identical features are aggregated into one weighted row before fitting. The coefficients
    are unchanged, and each solver iteration scales with distinct feature combinations rather than row count.
    Every category value gets a coefficient, and unseen values contribute nothing. Spark's Poisson solver
    supports at most 4,096 coefficients; the other solvers have no such limit.
    """

    family: Literal["binomial", "gaussian", "poisson"]
    label: Column
    categories: Mapping[str, Column]
    numbers: Mapping[str, Column] = field(default_factory=dict)

    def predict(
        self, training_df: DataFrame, df: DataFrame, output_col: str
    ) -> DataFrame:
        """Fit on `training_df` and add the expected value of the label to `df` as `output_col`."""
        features = self._inputs()
        labeled_df = training_df.withColumns(
            {**features, "_label": self.label.cast("double")}
        )
        # The classifier needs discrete labels, so group by label to avoid averaging the two classes.
        group_keys = [*features, "_label"] if self.family == "binomial" else [*features]
        grouped_df = labeled_df.groupBy(*group_keys).agg(
            avg("_label").alias("label"), count("*").alias("weight")
        )
        with materialized(grouped_df, "training") as weighted_df:
            num_examples = weighted_df.agg(F.sum("weight")).first()[0]
            if not num_examples:
                return df.withColumn(output_col, lit(_DEFAULT_PREDICTION[self.family]))
            # Regularization has the weight of one example, so it only shrinks the coefficients of rare values.
            model = Pipeline(
                stages=[*self._encoders(), self._solver(1 / num_examples)]
            ).fit(weighted_df)
        prediction = (
            vector_to_array(col("probability"))[1]
            if self.family == "binomial"
            else col("prediction")
        )
        # Floating-point sums are order-dependent, so round to keep reruns reproducible.
        return model.transform(df.withColumns(features)).select(
            *df.columns, F.round(prediction, 6).alias(output_col)
        )

    def _inputs(self) -> dict[str, Column]:
        tokens = [
            concat_ws("=", lit(name), value.cast("string"))
            for name, value in self.categories.items()
        ]
        numeric_features = {
            f"_{name}": value.cast("double") for name, value in self.numbers.items()
        }
        return (
            {"_categories": array(*tokens), **numeric_features}
            if tokens
            else numeric_features
        )

    def _encoders(self) -> list:
        numeric_cols = [f"_{name}" for name in self.numbers]
        if not self.categories:
            return [VectorAssembler(inputCols=numeric_cols, outputCol="features")]
        return [
            CountVectorizer(
                inputCol="_categories",
                outputCol="_indicators",
                vocabSize=_WHOLE_VOCABULARY,
            ),
            VectorAssembler(
                inputCols=["_indicators", *numeric_cols], outputCol="features"
            ),
        ]

    def _solver(self, reg_param: float) -> Estimator:
        common_params = {"weightCol": "weight", "regParam": reg_param}
        if self.family == "binomial":
            return LogisticRegression(
                family="binomial", standardization=False, tol=1e-4, **common_params
            )
        if self.family == "gaussian":
            return LinearRegression(
                solver="l-bfgs", standardization=False, tol=1e-4, **common_params
            )
        return GeneralizedLinearRegression(
            family=self.family, tol=1e-4, **common_params
        )


def bucketize(value: Column, *splits: int) -> Column:
    """Return the bucket index of `value`, using ascending `splits` as inclusive lower bounds. Nulls are preserved."""
    return sum((value >= split).cast("int") for split in splits)
