"""Model of the probability that an award results in a cancelled contract."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import is_valid_supplier_id
from tenderlens.models import features
from tenderlens.operators.combine import lookup
from tenderlens.sources.scratch import materialize

CATEGORIES = ("tipo_contratacion", "tipo_contrato")
REFERENCE_PRICE = 2e7
# L2 penalty, expressed as the precision of a prior on each weight, so it weakens with more data.
PRIOR_PRECISION = 3.0


def score_cancellation_risk(
    processes: DataFrame,
    cancelled: DataFrame,
    split_date: date = features.DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Fit a logistic regression on awards before ``split_date`` and score those on or after it.

    Returns ``id_proceso``, its ``risk_score`` and, for evaluation only, the actual ``cancelled``
    outcome. The features are procurement method, contract type, price and duration.
    """
    outcomes = cancelled.select(
        F.col("id_proceso_compra").alias("id_portafolio"),
        F.lit(True).alias("cancelled"),
    ).distinct()
    awards = features.get_dated_processes(processes).filter(is_valid_supplier_id())
    price = F.col("monto_precio_base").cast("double")
    examples = lookup(awards, outcomes, "id_portafolio").select(
        "id_proceso",
        (F.col("fecha_publicacion") < split_date).alias("is_past"),
        F.col("cancelled").isNotNull().alias("cancelled"),
        *map(features.category, CATEGORIES),
        features.log_ratio(price, REFERENCE_PRICE, 6.0).alias("price"),
        features.log_duration().alias("duration"),
    )
    examples = features.with_features(
        materialize(examples, "examples"), [*CATEGORIES, "price", "duration"]
    )
    train_df = examples.filter("is_past")
    scoring_df = examples.filter("NOT is_past")

    num_train, num_cancelled = train_df.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    if num_cancelled in (0, num_train):
        # The training set is empty or has one class, so fall back to the smoothed base rate.
        score = F.lit((num_cancelled + 1) / (num_train + 2))
    else:
        estimator = LogisticRegression(
            regParam=PRIOR_PRECISION / num_train, standardization=False, tol=1e-5
        )
        model = estimator.fit(
            train_df.withColumn("label", F.col("cancelled").cast("double"))
        )
        score = 1 / (1 + F.exp(-features.linear_score(model)))
    return scoring_df.select("id_proceso", "cancelled", score.alias("risk_score"))
