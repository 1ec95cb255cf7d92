"""Tests for results with no exact SQL equivalent: sketches, models and identity resolution."""

import math
import random
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tenderlens.cleaning import datasets
from tenderlens.cleaning.sql import TYPED_OFFERS, TYPED_PROCESSES
from tenderlens.indicators.sql import CURRENT_PROCESSES, VALID_SUPPLIER_FILTER
from tenderlens.models import queries as models
from tenderlens.models.cancellation import score_cancellation_risk
from tenderlens.models.price import estimate_prices
from tenderlens.models.segments import (
    COUNT_COLUMNS,
    segment_suppliers,
    aggregate_supplier_behaviour,
)
from tenderlens.reports import queries as reports
from tenderlens.reports.competition import estimate_distinct_bidders
from tenderlens.reports.names import MENTION_COLUMNS_BY_DATASET, resolve_identities
from tenderlens.reports.processes import compute_price_quantiles
from tenderlens.sources.archive import Archive
from tests.support import (
    assert_matches_sql,
    create_cleaned_df,
    get_data_dir,
    create_df,
    run_sql,
    collect_sorted_rows,
)

RECENT_PROCESS_FILTER = (
    "id_proceso IS NOT NULL AND fecha_publicacion >= DATE '2023-01-01'"
)


@pytest.fixture(scope="module")
def sample(spark):
    return Archive(spark, get_data_dir("sf0.01"))


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, sample):
    sql = f"""SELECT tipo_contratacion, year(fecha_publicacion), list(monto_precio_base)
              FROM ({TYPED_PROCESSES}) WHERE monto_precio_base > 0 GROUP BY ALL"""
    prices_by_group = {
        (contract_type, year): prices
        for contract_type, year, prices in run_sql(sample.folder, sql)[1]
    }
    rows = collect_sorted_rows(reports.approx_price_quantiles(spark, sample.folder))
    assert len(rows) == len(prices_by_group)
    for contract_type, year, count, *estimates in rows:
        prices = prices_by_group[contract_type, year]
        assert count == len(prices)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices) <= (quantile + 0.005) * count
            )
            assert (
                sum(price <= estimate for price in prices) >= (quantile - 0.005) * count
            )


def test_price_quantiles_preserve_decimal_precision(spark):
    price = "123456789012345678.901"
    quantiles_df = compute_price_quantiles(
        create_cleaned_df(spark, datasets.PROCESSES, [{"monto_precio_base": price}])
    )
    assert collect_sorted_rows(quantiles_df) == [(None, None, 1, *[Decimal(price)] * 3)]


@pytest.mark.parametrize("folder", ["archive", "empty_archive"])
def test_small_bidder_counts_are_exact(spark, folder, request):
    folder = request.getfixturevalue(folder)
    sql = f"""SELECT if(grouping(id_nit_entidad) = 1, 'total', 'buyer') AS level, id_nit_entidad,
                     count(*) AS offer_rows, count(DISTINCT id_nit_proveedor) AS approx_bidders
              FROM ({TYPED_OFFERS}) WHERE {VALID_SUPPLIER_FILTER} GROUP BY ROLLUP (id_nit_entidad)"""
    assert_matches_sql(reports.approx_supplier_counts(spark, folder), folder, sql)


def test_large_bidder_counts_are_within_tolerance_and_ignore_duplicates(spark):
    offers_df = spark.range(200_000).select(
        (F.col("id") % 2).cast("string").alias("id_nit_entidad"),
        F.col("id").cast("string").alias("id_nit_proveedor"),
    )
    counts, counts_with_duplicates = (
        collect_sorted_rows(
            estimate_distinct_bidders(df), "id_nit_entidad", "approx_bidders"
        )
        for df in (offers_df, offers_df.union(offers_df).repartition(3))
    )
    assert counts == counts_with_duplicates
    assert [count for _, count in counts] == pytest.approx(
        [200_000, 100_000, 100_000], rel=0.03
    )


def test_cancellation_risk_ranks_holdout_awards_without_label_leakage(spark, sample):
    scores_df = models.cancellation_risk_model(spark, sample.folder)
    labels_sql = f"""
        SELECT id_proceso, (id_portafolio IN (SELECT trim(id_proceso_compra, ' ')
                                              FROM cancelled_contracts)) IS TRUE AS cancelled
        FROM ({CURRENT_PROCESSES}) WHERE {RECENT_PROCESS_FILTER} AND {VALID_SUPPLIER_FILTER}"""
    assert_matches_sql(scores_df.drop("risk_score"), sample.folder, labels_sql)
    labelled_df = scores_df.withColumn("label", F.col("cancelled").cast("double"))
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="risk_score").evaluate(
            labelled_df
        )
        > 0.65
    )
    assert abs(labelled_df.agg(F.avg("risk_score") - F.avg("label")).first()[0]) < 0.03

    train_ids_sql = f"""SELECT DISTINCT id_portafolio FROM ({CURRENT_PROCESSES})
               WHERE fecha_publicacion < DATE '2023-01-01'"""
    train_ids_df = create_df(
        spark, "id_proceso_compra string", run_sql(sample.folder, train_ids_sql)[1]
    )
    train_cancellations_df = sample.load(datasets.CANCELLED_CONTRACTS).join(
        train_ids_df, "id_proceso_compra"
    )
    rescored_df = score_cancellation_risk(
        sample.load(datasets.PROCESSES).repartition(3), train_cancellations_df
    )
    assert collect_sorted_rows(
        rescored_df, "id_proceso", "risk_score"
    ) == collect_sorted_rows(scores_df, "id_proceso", "risk_score")


def test_price_model_beats_median_baseline_on_holdout_processes(spark, sample):
    estimates_df = models.expected_price_model(spark, sample.folder)
    priced_clause = f"FROM ({CURRENT_PROCESSES}) WHERE monto_precio_base > 0 AND"
    holdout_sql = (
        f"SELECT id_proceso, monto_precio_base {priced_clause} {RECENT_PROCESS_FILTER}"
    )
    assert_matches_sql(
        estimates_df.select("id_proceso", "monto_precio_base"),
        sample.folder,
        holdout_sql,
    )
    train_median_sql = f"SELECT median(monto_precio_base) {priced_clause} NOT ({RECENT_PROCESS_FILTER})"
    [(train_median,)] = run_sql(sample.folder, train_median_sql)[1]
    rows = collect_sorted_rows(estimates_df)
    model_error = statistics.median(abs(math.log(ratio)) for *_, ratio in rows)
    baseline_error = statistics.median(
        abs(math.log(price / train_median)) for _, price, *_ in rows
    )
    assert model_error < 0.6 * baseline_error
    assert (
        collect_sorted_rows(models.expected_price_model(spark, sample.folder)) == rows
    )


def test_price_estimate_is_unaffected_by_outliers_and_holdout_prices(spark):
    train_prices = [
        ("01/01/2022", str(price)) for price in [90, 100, 110] * 30 + [10**25]
    ]
    rows = [
        {
            "id_proceso": str(n),
            "fecha_publicacion": publication_date,
            "monto_precio_base": price,
        }
        for n, (publication_date, price) in enumerate(
            [*train_prices, ("01/01/2023", "1"), ("01/01/2023", "1e9")]
        )
    ]
    rows[-1]["id_codigo_categoria"] = "unseen"
    estimates = collect_sorted_rows(
        estimate_prices(create_cleaned_df(spark, datasets.PROCESSES, rows)),
        "expected_price",
    )
    assert [price for (price,) in estimates] == pytest.approx([100, 100], rel=0.05)


def test_models_return_defaults_without_training_data(spark):
    row = {"id_proceso": "1", "fecha_publicacion": "1/1/2024", "monto_precio_base": "5"}
    processes_df = create_cleaned_df(
        spark, datasets.PROCESSES, [row | {"id_nit_proveedor": "9"}]
    )
    cancelled_df = create_cleaned_df(spark, datasets.CANCELLED_CONTRACTS, [])
    assert collect_sorted_rows(score_cancellation_risk(processes_df, cancelled_df)) == [
        ("1", False, 0.5)
    ]
    assert collect_sorted_rows(estimate_prices(processes_df), "expected_price") == [
        (1.0,)
    ]


@pytest.mark.parametrize(
    "query",
    [
        models.cancellation_risk_model,
        models.expected_price_model,
        models.supplier_segments,
    ],
    ids=lambda query: query.__name__,
)
def test_models_handle_edge_cases_and_empty_input(spark, archive, empty_archive, query):
    rows = collect_sorted_rows(query(spark, archive))
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )
    assert query(spark, empty_archive).isEmpty()


def test_supplier_behaviour_counts_ignore_duplicates(spark):
    delivery = {"id_contrato": "CO1.PCCNTR.1", "cant_recibir": "10"}
    rows_by_dataset = {
        datasets.PROCESSES: [{"id_proceso": "CO1.REQ.1", "id_nit_proveedor": "a"}] * 2,
        datasets.OFFERS: [
            {"id_proceso_compra": "P", "id_nit_proveedor": bidder}
            for bidder in ("a", "a", "b", "No Definido")
        ],
        datasets.DELIVERIES: [
            delivery | {"cant_recibida": quantity} for quantity in ("9", "10")
        ],
        datasets.CANCELLED_CONTRACTS: [
            {"id_contrato": "CO1.PCCNTR.1", "id_proveedor": "a"}
        ]
        * 2,
    }
    behaviour_df = aggregate_supplier_behaviour(
        *(create_cleaned_df(spark, *pair) for pair in rows_by_dataset.items())
    )
    assert collect_sorted_rows(behaviour_df) == [
        ("a", 1, 1, 2, 1, 0, 1),
        ("b", 1, 0, 0, 0, 0, 0),
    ]


def test_segmentation_recovers_synthetic_clusters_and_flags_rare_segment(spark):
    rng = random.Random(6)
    cluster_specs = {
        "winner": (150, (40, 30, 100, 2, 2, 0)),
        "loser": (100, (40, 0, 0, 0, 0, 0)),
        "defaulter": (10, (40, 30, 100, 80, 80, 20)),
    }
    rows = [
        (f"{label}-{n}", *(round(count * rng.uniform(0.9, 1.1)) for count in counts))
        for label, (size, counts) in cluster_specs.items()
        for n in range(size)
    ]
    schema = "id_nit_proveedor string, " + ", ".join(
        f"{name} long" for name in COUNT_COLUMNS
    )
    behaviour_df = create_df(spark, schema, rows)
    segments_df = segment_suppliers(behaviour_df, segments=3)
    label = F.substring_index("id_nit_proveedor", "-", 1)
    assert collect_sorted_rows(
        segments_df.select("segment", label, "segment_size", "unusual").distinct()
    ) == [
        (1, "winner", 150, False),
        (2, "loser", 100, False),
        (3, "defaulter", 10, True),
    ]
    assert collect_sorted_rows(
        segment_suppliers(behaviour_df.repartition(3), segments=3)
    ) == collect_sorted_rows(segments_df)


def test_identity_resolution_matches_by_id_then_unambiguous_name(spark):
    expected = {
        ("900-4", "OBRAS PEÑÓN SAS"): ("id:900", "tax_id"),
        ("0900", None): ("id:900", "tax_id"),
        ("77", "SU DUEÑA"): ("id:900", "tax_id"),
        ("No Definido", "OBRAS PENON S.A.S."): ("id:900", "name"),
        (None, "OBRAS PEXÓN SAS"): ("id:900", "near_name"),
        ("1", "ANA DÍAZ LUNA"): ("id:1", "tax_id"),
        ("2", "ANA DÍAZ LUNA"): ("id:2", "tax_id"),
        (None, "ANA DIAZ LUNA"): ("name:ANADIAZLUNA", "ambiguous_name"),
        (None, "SIN NUMERO LTDA"): ("name:SINNUMEROLTDA", "name_only"),
        (None, "SIN NUMERA LTDA"): ("name:SINNUMEROLTDA", "name_only"),
        ("3", "LUZ"): ("id:3", "tax_id"),
        (None, "LUX"): ("name:LUX", "name_only"),
    }
    mentions = [
        *expected,
        (None, "SIN NUMERO LTDA"),
        ("No Adjudicado", "No Adjudicado"),
    ]
    input_dfs = {
        dataset: create_cleaned_df(spark, dataset, [])
        for dataset in MENTION_COLUMNS_BY_DATASET
    }
    offers = [
        {"id_nit_proveedor": tax_id, "nombre_proveedor": name}
        for tax_id, name in mentions
    ]
    input_dfs[datasets.OFFERS] = create_cleaned_df(spark, datasets.OFFERS, offers)
    registration = {"id_empresa": "77", "id_nit_empresa": "900"}
    input_dfs[datasets.REGISTRY] = create_cleaned_df(
        spark, datasets.REGISTRY, [registration]
    )
    resolved_df = resolve_identities(input_dfs).filter(
        F.col("source") == "tender_offers"
    )
    rows = collect_sorted_rows(
        resolved_df, "source_id", "source_name", "supplier_key", "matched_by"
    )
    assert {row[:2]: row[2:] for row in rows} == expected
    assert len(rows) == len(expected)


def test_identity_resolution_recovers_masked_supplier_ids_in_offers(spark, sample):
    input_dfs = sample.loads(MENTION_COLUMNS_BY_DATASET)
    offers_df = input_dfs[datasets.OFFERS]
    ground_truth = defaultdict(set)
    for tax_id, name in collect_sorted_rows(
        offers_df.filter(VALID_SUPPLIER_FILTER), "id_nit_proveedor", "nombre_proveedor"
    ):
        ground_truth[name].add("id:" + tax_id.partition("-")[0])
    input_dfs[datasets.OFFERS] = offers_df.withColumn(
        "id_nit_proveedor", F.lit(None).cast("string")
    )
    resolved_df = resolve_identities(input_dfs).filter(
        F.col("source") == "tender_offers"
    )
    predictions = [
        row
        for row in collect_sorted_rows(resolved_df, "source_name", "supplier_key")
        if row[0] in ground_truth
    ]
    match_is_correct = [
        key in ground_truth[name] for name, key in predictions if key.startswith("id:")
    ]
    assert len(match_is_correct) > 0.95 * len(predictions)
    assert statistics.mean(match_is_correct) > 0.995
