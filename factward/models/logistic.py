"""Binary logistic regression, fitted with MLlib and stored as plain coefficients that are cheap to serialize."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, lit
from pyspark.sql.types import StructType

from factward.workspace import materialize

MAX_ITERATIONS = 50

# The schema MLlib uses to store a vector in Parquet.
ML_VECTOR_SCHEMA = (
    "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
)

# Every iteration of the optimizer is a Spark job, so tasks smaller than this are mostly overhead.
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class LogisticModel:
    weights: Sequence[float]
    intercept: float

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1, given one feature column per weight."""
        terms = (
            feature * weight
            for feature, weight in zip(features, self.weights, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row. Identical rows score the same regardless of position."""
        margins = (features * np.asarray(self.weights)).sum(axis=1) + self.intercept
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-margins))


def to_ml_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert rows to sparse :data:`ML_VECTOR_SCHEMA` structs, so the optimizer skips the zeros in word vectors."""
    row_indices, col_indices = np.nonzero(matrix)
    offsets = np.searchsorted(row_indices, np.arange(len(matrix) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(matrix), np.int8),
        "size": np.full(len(matrix), matrix.shape[1], np.int32),
        "indices": pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(
            offsets, matrix[row_indices, col_indices].astype(np.float64)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def fit_logistic(
    examples: DataFrame, max_iterations: int = MAX_ITERATIONS, reg_param: float = 0.0
) -> LogisticModel | None:
    """Fit with an intercept on ``features`` (an MLlib vector), ``label`` and ``weight``. Return None if empty."""
    # Import lazily: tasks load this module for inference and should not pay the cost of importing MLlib.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import VectorUDT

    schema = (
        StructType()
        .add("features", VectorUDT())
        .add("label", "double")
        .add("weight", "double")
    )
    typed_df = examples.selectExpr(
        "features", "double(label) AS label", "double(weight) AS weight"
    )
    train_df = materialize(typed_df, "examples", schema)
    n_tasks = math.ceil(train_df.count() / _EXAMPLES_PER_TASK)
    if not n_tasks:
        return None
    model = LogisticRegression(
        weightCol="weight", maxIter=max_iterations, regParam=reg_param
    ).fit(train_df.coalesce(n_tasks))
    return LogisticModel(model.coefficients.toArray().tolist(), model.intercept)
