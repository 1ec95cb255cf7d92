"""Estimate expected base prices to help detect overpriced purchases."""

from datetime import date
from itertools import accumulate

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlens.models import features
from tenderlens.sources.scratch import materialize

CATEGORIES = ("id_codigo_categoria", "tipo_contratacion", "tipo_contrato")
# Ridge penalty: shrinks a category's coefficient as if it had this many extra average rows.
PRIOR_WEIGHT = 1.0
# Training log prices are clamped to this many interquartile ranges beyond the quartiles.
OUTLIER_RANGES = 2.0


def estimate_prices(
    processes: DataFrame, split_date: date = features.DEFAULT_SPLIT_DATE
) -> DataFrame:
    """Regress log price on category, procurement method, contract type and duration.

    Returns each priced process from ``split_date`` onward with its ``expected_price`` and the
    ``price_ratio`` of actual to expected. Trains only on earlier processes to avoid data leakage.
    """
    price = F.col("monto_precio_base")
    examples = (
        features.get_dated_processes(processes)
        .filter(price > 0)
        .select(
            "id_proceso",
            price,
            (F.col("fecha_publicacion") < split_date).alias("is_past"),
            F.log(price).alias("log_price"),
            *map(features.category, CATEGORIES),
            features.log_duration().alias("duration"),
        )
    )
    examples = features.with_features(
        materialize(examples, "examples"), [*CATEGORIES, "duration"]
    )
    train_df = examples.filter("is_past")
    scoring_df = examples.filter("NOT is_past")

    count, low, high = _compute_outlier_bounds(train_df)
    if low == high:
        expected = F.exp(F.lit(low))
    else:
        estimator = LinearRegression(
            regParam=PRIOR_WEIGHT / count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-5,
        )
        labelled = train_df.withColumn(
            "label", features.clamp(F.col("log_price"), low, high)
        )
        expected = F.exp(features.linear_score(estimator.fit(labelled)))
    estimates = scoring_df.select("id_proceso", price, expected.alias("expected_price"))
    return estimates.withColumn("price_ratio", price / F.col("expected_price"))


def _compute_outlier_bounds(train_df: DataFrame) -> tuple[int, float, float]:
    """Return the row count and the log price bounds used to clamp likely data entry errors."""
    # Prices span at most 30 digits, so the histogram has at most 700 bins.
    bins = sorted(
        train_df.groupBy(F.floor(F.col("log_price") * 10))
        .agg(
            F.count("*").alias("rows"),
            F.min("log_price").alias("low"),
            F.max("log_price").alias("high"),
        )
        .collect()
    )
    if not bins:
        return 0, 0.0, 0.0
    cum_counts = list(accumulate(b.rows for b in bins))
    q1, q3 = (
        next(
            b
            for b, cum_count in zip(bins, cum_counts)
            if cum_count >= quantile * cum_counts[-1]
        )
        for quantile in (0.25, 0.75)
    )
    margin = OUTLIER_RANGES * max(q3.high - q1.low, 1.0)
    return (
        cum_counts[-1],
        max(q1.low - margin, bins[0].low),
        min(q3.high + margin, bins[-1].high),
    )
