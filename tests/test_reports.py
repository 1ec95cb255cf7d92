"""Test reports on small handwritten datasets with hard-coded expected results."""

from pyspark.sql import functions as F

from tenderlens.cleaning.datasets import DELIVERIES, OFFERS, PROCESSES
from tenderlens.reports import cases, competition, consistency
from tenderlens.streaming.contracts import STORED_SCHEMA
from tests.support import create_cleaned_df, create_df, collect_sorted_rows


def test_contracts_are_reconciled_by_purchase_buyer_and_supplier(spark):
    join_keys = ("id_portafolio", "id_nit_entidad", "id_nit_proveedor")
    awards = [
        ("CO1.BDOS.0070", "b", "s", "10"),
        ("CO1.BDOS.70", "b", "s", "30"),
        ("CO1.BDOS.70", "No Definido", "t", "99"),
        ("CO1.BDOS.70", "b", "unpriced", None),
        ("CO1.BDOS.000", "b", "s", "99"),
    ]
    process_rows = [
        dict(zip((*join_keys, "monto_total_adjudicado"), row)) for row in awards
    ]
    contracts = [
        ("within", "070", "b", "s", 30),
        ("above", "70", "b", "s", 31),
        ("above", "1", "b", "s", 1),
        ("unpriced", "70", "b", "unpriced", 1),
        ("no award", "70", "b", "t", 1),
        ("other buyer", "70", "No Definido", "t", 1),
        ("untrimmed", "70 ", "b", "s", 1),
        ("zeros", "0", "b", "s", 1),
        (None, "70", "b", "s", 1),
    ]
    columns = ("sequence_no", "id_no_contrato", *join_keys, "monto_contrato")
    events = [
        dict(zip(columns, (sequence_no, *row)))
        for sequence_no, row in enumerate(contracts)
    ]
    reconciled_df = consistency.reconcile_contracts(
        create_df(spark, STORED_SCHEMA, events),
        create_cleaned_df(spark, PROCESSES, process_rows * 2),
    )
    assert collect_sorted_rows(reconciled_df) == [
        ("above", "confirmed", 31, 30, True),
        ("no award", "no_award", 1, None, None),
        ("other buyer", "other_buyer", 1, None, None),
        ("unpriced", "confirmed", 1, None, None),
        ("untrimmed", "unknown_purchase", 1, None, None),
        ("within", "confirmed", 30, 30, False),
        ("zeros", "unknown_purchase", 1, None, None),
    ]


def test_referential_integrity_check_counts_and_writes_orphan_records(spark, tmp_path):
    processes = [("P1", "one"), ("P1", "one"), ("P2", "several"), (None, "several")]
    foreign_keys = ["one", " one ", "several", "ONE", "ONE", "No Definido", " "]
    process_rows = [
        {"id_proceso": process_id, "id_portafolio": purchase_id}
        for process_id, purchase_id in processes
    ]
    dfs_by_dataset = {
        dataset: create_cleaned_df(spark, dataset, [])
        for dataset in consistency.JOIN_KEYS
    } | {
        PROCESSES: create_cleaned_df(spark, PROCESSES, process_rows),
        OFFERS: create_cleaned_df(
            spark, OFFERS, [{"id_proceso_compra": key} for key in foreign_keys]
        ),
    }
    report = collect_sorted_rows(
        consistency.check_referential_integrity(dfs_by_dataset, str(tmp_path))
    )
    assert report[-1] == ("tender_offers", 7, 1, 3, 2, 1, 2)
    assert [row[1:] for row in report[:-1]] == [(0,) * 6] * 3
    orphans_df = spark.read.parquet(f"{tmp_path}/tender_offers")
    assert orphans_df.columns == dfs_by_dataset[OFFERS].columns
    assert collect_sorted_rows(orphans_df, "id_proceso_compra") == [
        ("No Definido",),
        ("ONE",),
        ("ONE",),
    ]


def test_delivery_delays_count_calendar_days_up_to_cutoff_date(spark):
    supplier_by_serial = {"12345678": "s", "123456789": "later", "2": "No Definido"}
    deliveries = [
        ("12345678", "03-01 23", "03-02 00"),
        ("12345678", "03-01 00", "03-05 12"),
        ("12345678", "03-01 00", "03-01 23"),
        ("12345678", "03-01 00", "04-01 00"),
        ("12345678", "03-31 00", "03-31 01"),
        ("2", "03-30 00", "03-31 23"),
        ("3", "03-30 00", "never"),
    ]
    delivery_rows = [
        {
            "id_contrato": f"CO1.PCCNTR.{serial}",
            "fecha_entrega_esperada": f"2024-{due_at}:00:00.0",
            "fecha_entrega_real": f"2024-{delivered_at}:00:00.0",
        }
        for serial, due_at, delivered_at in deliveries
    ]
    awards = [
        {"id_proceso": f"CO1.REQ.{n}", "id_nit_proveedor": supplier_by_serial[n]}
        for n in supplier_by_serial
    ]
    processes_df = create_cleaned_df(spark, PROCESSES, awards)
    delays_df = cases.summarize_delivery_delays(
        create_cleaned_df(spark, DELIVERIES, delivery_rows), processes_df
    )
    assert collect_sorted_rows(delays_df) == [
        (None, 2, 1, 1, 1, 1.0, 1),
        ("s", 4, 1, 2, 1, 2.5, 4),
    ]


def test_find_related_bidders_avoids_join_explosion_on_placeholder_ids(spark):
    """Joining both placeholder bidders' bids to their representatives would produce five billion rows."""
    placeholders_df = spark.range(50_000).withColumn(
        "bidder", F.explode(F.lit(["0", "1"]))
    )
    offers_df = placeholders_df.selectExpr(
        "string(id) id_proceso_compra", "bidder id_nit_proveedor"
    )
    offers_df = offers_df.union(create_df(spark, offers_df.schema, [("7", "real")]))
    registry_df = placeholders_df.selectExpr("bidder", "bidder", "bidder || '-' || id")
    registry_df = registry_df.union(
        create_df(spark, "a string, b string, c string", [("real", None, "1-5")])
    )
    registry_df = registry_df.toDF("id_nit_empresa", "id_empresa", "id_nit_rep_leg")
    assert collect_sorted_rows(
        competition.find_related_bidders(offers_df, registry_df)
    ) == [("7", "1-5", 2, "1,real")]
