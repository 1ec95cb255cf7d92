"""Cluster suppliers by their bidding, award, delivery and cancellation history."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.functions.identifiers import contract_serial, is_valid_supplier_id
from tenderlens.functions.numbers import is_numerically_less
from tenderlens.indicators.awards import get_latest_records
from tenderlens.operators.combine import union_all
from tenderlens.reports.cases import get_contract_owners
from tenderlens.sources.scratch import materialize

SUPPLIER = "id_nit_proveedor"
COUNT_COLUMNS = (
    "bids",
    "awards",
    "deliveries",
    "short_deliveries",
    "late_deliveries",
    "cancellations",
)
# A segment is unusual if any feature of its centroid has at least this absolute z-score.
OUTLIER_STDDEVS = 2.0
SEED = 20_240_331


def aggregate_supplier_behaviour(
    processes: DataFrame, offers: DataFrame, deliveries: DataFrame, cancelled: DataFrame
) -> DataFrame:
    """Compute the ``COUNT_COLUMNS`` for each supplier.

    ``bids`` counts distinct purchases and ``cancellations`` counts distinct contracts.
    """
    latest_awards = get_latest_records(processes, SUPPLIER)
    is_short = is_numerically_less(F.col("cant_recibida"), F.col("cant_recibir"))
    is_late = F.col("fecha_entrega_real") > F.col("fecha_entrega_esperada")
    delivery_counts = deliveries.groupBy(contract_serial().alias("serial")).agg(
        F.count("*").alias("deliveries"),
        F.count_if(is_short).alias("short_deliveries"),
        F.count_if(is_late).alias("late_deliveries"),
    )
    cancellations = cancelled.select(
        F.col("id_proveedor").alias(SUPPLIER), "id_contrato"
    )
    facts = (
        offers.select(SUPPLIER, "id_proceso_compra")
        .distinct()
        .withColumn("bids", F.lit(1)),
        latest_awards.withColumn("awards", F.lit(1)),
        delivery_counts.join(get_contract_owners(latest_awards), "serial"),
        cancellations.distinct().withColumn("cancellations", F.lit(1)),
    )
    aligned = union_all(
        df.select(
            SUPPLIER,
            *(c if c in df.columns else F.lit(0).alias(c) for c in COUNT_COLUMNS),
        )
        for df in facts
    )
    totals = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
    return aligned.filter(is_valid_supplier_id()).groupBy(SUPPLIER).agg(*totals)


def segment_suppliers(behaviour: DataFrame, segments: int = 8) -> DataFrame:
    """Cluster suppliers with k-means on standardised features.

    Adds ``segment`` (1 is the largest), ``segment_size``, ``segment_trait`` (the segment's most
    extreme feature), an ``unusual`` flag, and the supplier's ``distance`` from the centroid.
    """
    features = _build_feature_columns()
    behaviour = materialize(behaviour, "behaviour")
    stats = behaviour.agg(
        *(
            F.array(F.round(F.avg(c), 6), F.round(F.stddev_pop(c), 6))
            for c in features.values()
        )
    ).first()
    z_scores = [
        (feature - (mean or 0)) / (stddev or 1)
        for feature, (mean, stddev) in zip(features.values(), stats)
    ]
    scaled = behaviour.withColumn("scores", F.array(*z_scores))
    scaled = scaled.withColumn("features", array_to_vector("scores"))

    if any(stddev for _, stddev in stats):
        # Seeded initialisation samples by position, so partitioning and order must be stable.
        num_partitions = int(
            scaled.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        train_df = scaled.repartition(num_partitions, SUPPLIER).sortWithinPartitions(
            SUPPLIER
        )
        model = KMeans(k=segments, seed=SEED, tol=1e-2).fit(train_df)
        predictions, sizes = model.transform(scaled), model.summary.clusterSizes
        centroids = [centroid.round(9).tolist() for centroid in model.clusterCenters()]
    else:
        predictions, sizes = scaled.withColumn("prediction", F.lit(0)), [scaled.count()]
        centroids = [[0.0] * len(features)]

    by_size = sorted(
        range(len(centroids)), key=lambda index: (-sizes[index], centroids[index])
    )
    descriptions = [
        _describe_segment(
            by_size.index(index) + 1, sizes[index], dict(zip(features, centroid))
        )
        for index, centroid in enumerate(centroids)
    ]
    squared_diffs = F.zip_with(
        "scores", "centre", lambda score, centroid: (score - centroid) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        predictions.withColumn("described", F.array(*descriptions)[F.col("prediction")])
        .select(SUPPLIER, *COUNT_COLUMNS, "scores", "described.*")
        .withColumn("distance", F.round(distance, 6))
        .drop("scores", "centre")
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build the clustering features, smoothing rates so small samples do not yield extremes."""
    bids, awards, deliveries, short, late, cancellations = map(F.col, COUNT_COLUMNS)
    return {
        "bidding": F.log1p(bids),
        "winning": F.log1p(awards),
        "win rate": awards / (F.greatest(bids, awards) + 2),
        "shortfall rate": short / (deliveries + 5),
        "delay rate": late / (deliveries + 5),
        "cancellation rate": cancellations / (F.greatest(awards, cancellations) + 2),
    }


def _describe_segment(segment_id: int, size: int, centroid: dict[str, float]) -> Column:
    feature = max(centroid, key=lambda name: abs(centroid[name]))
    direction = "high" if centroid[feature] > 0 else "low"
    return F.struct(
        F.lit(segment_id).alias("segment"),
        F.lit(size).cast("long").alias("segment_size"),
        F.lit(f"{direction} {feature}" if centroid[feature] else "average").alias(
            "segment_trait"
        ),
        F.lit(abs(centroid[feature]) >= OUTLIER_STDDEVS).alias("unusual"),
        F.lit(list(centroid.values())).alias("centre"),
    )
