"""Feature engineering shared by the procurement process models."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tenderlens.functions.numbers import to_number
from tenderlens.indicators.awards import RECENCY_ORDER
from tenderlens.operators.dedupe import keep_max_by

# Models train on processes published before this date and score the rest.
DEFAULT_SPLIT_DATE = date(2023, 1, 1)
HASHED_FEATURES = 2**15
WEIGHT_DIGITS = 4

FEATURE_COLUMNS = (
    "tipo_contratacion",
    "tipo_contrato",
    "id_codigo_categoria",
    "cantidad_duracion",
    "tipo_duracion",
)
DAYS_PER_UNIT = {"DIAS": 1, "MESES": 30}
REFERENCE_DURATION_DAYS = 150


def get_dated_processes(processes: DataFrame) -> DataFrame:
    """Return the latest record for each process, including its ``FEATURE_COLUMNS``.

    Processes without an ID or a publication date are dropped.
    """
    with_id = processes.filter(F.col("id_proceso").isNotNull())
    latest = keep_max_by(with_id, ["id_proceso"], [*RECENCY_ORDER, *FEATURE_COLUMNS])
    return latest.filter(F.col("fecha_publicacion").isNotNull())


def clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def log_ratio(value: Column, reference: float, limit: float) -> Column:
    """Return ``log(value / reference)`` clamped to ``[-limit, limit]``, or zero if undefined."""
    return F.coalesce(clamp(F.log(value / reference), -limit, limit), F.lit(0.0))


def log_duration() -> Column:
    units = F.create_map(
        *(F.lit(part) for unit in DAYS_PER_UNIT.items() for part in unit)
    )
    days = (
        to_number(F.col("cantidad_duracion"), DoubleType())
        * units[F.upper("tipo_duracion")]
    )
    return log_ratio(days, REFERENCE_DURATION_DAYS, 4.0)


def category(column: str) -> Column:
    """Uppercase a categorical feature, treating null as its own category."""
    return F.coalesce(F.upper(column), F.lit("")).alias(column)


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash columns into a ``features`` vector, which handles unseen values without a vocabulary."""
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES, inputCols=list(columns), outputCol="features"
    )
    return hasher.transform(df)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the dot product of the model's weights and ``features``, plus the intercept.

    The last digits of fitted weights depend on task completion order, so the weights are
    rounded to keep scores reproducible.
    """
    weights_json = json.dumps(
        model.coefficients.toArray().round(WEIGHT_DIGITS).tolist()
    )
    weights = F.from_json(F.lit(weights_json), "array<double>")
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"], vector["values"], lambda i, value: weights[i] * value
    )
    intercept = F.lit(round(model.intercept, WEIGHT_DIGITS))
    return F.aggregate(terms, intercept, lambda acc, x: acc + x)
