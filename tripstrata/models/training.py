"""Shared utilities for the trip models: inputs, time-based train/test split, fitting and persistence."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.times import timestamp_ntz_lit
from tripstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)

# Large enough to keep the fit solvable with rare or collinear terms, small enough not to bias the others.
_RIDGE_PENALTY = 1e-3


def split_by_pickup(
    records: DataFrame, cutoff: datetime | str
) -> tuple[DataFrame, DataFrame]:
    """Split records into a training set (pickup before ``cutoff``) and a test set (pickup at or after it)."""
    is_before_cutoff = F.col("pickup_at") < timestamp_ntz_lit(cutoff)
    return records.where(is_before_cutoff), records.where(~is_before_cutoff)


def make_column_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions, so they are persisted with the model."""
    select_list = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def aggregate_cell_means(
    examples: DataFrame, cells: Mapping[str, str], means: Mapping[str, str]
) -> DataFrame:
    """Group by the ``cells`` expressions and materialize the averages of ``means`` and the row count as ``weight``.

    This is the only pass over the examples. The solver then runs on the groups (cells), whose number plateaus as
    the data grows.
    """
    grouped = examples.groupBy(
        *(F.expr(expression).alias(name) for name, expression in cells.items())
    )
    averages = (
        F.avg(F.expr(expression)).alias(name) for name, expression in means.items()
    )
    return materialize(grouped.agg(F.expr("count(*) AS weight"), *averages), "cells")


def has_examples(cells: DataFrame) -> bool:
    if cells.isEmpty():
        log.warning(
            "No records to learn from; the model will give every record the same estimate"
        )
        return False
    return True


def fit_linear(
    cells: DataFrame, terms: Sequence[str], fallback: float
) -> SQLTransformer:
    """Fit ``label`` on the SQL expressions ``terms`` by weighted least squares; return a stage adding ``prediction``.

    The stage evaluates the fitted formula in SQL, so scoring needs no feature vectors. Null terms are treated as 0.
    If there are no examples, the prediction is ``fallback``.
    """
    if not has_examples(cells):
        return make_column_transformer({"prediction": f"double({fallback})"})
    features = {
        f"_term_{i}": f"coalesce(double({term}), 0d)" for i, term in enumerate(terms)
    }
    inputs = cells.selectExpr(
        "label",
        "weight",
        *(f"{expression} AS {name}" for name, expression in features.items()),
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        inputs
    )
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(vectors)
    products = map("{}d * {}".format, model.coefficients.toArray(), features.values())
    return make_column_transformer(
        {"prediction": " + ".join([f"{model.intercept}d", *products])}
    )


def apply_model(
    model: PipelineModel, records: DataFrame, *output_cols: str
) -> DataFrame:
    """Add the model's ``output_cols`` to ``records``, dropping its intermediate columns."""
    return model.transform(records).select(*records.columns, *output_cols)


def save_model(model: PipelineModel, location: str) -> None:
    """Save the model to ``location``, which must not exist yet. Load it with ``PipelineModel.load``."""
    model.save(location)
    log.info("Stored the model at %s", location)
