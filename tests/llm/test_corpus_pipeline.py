from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tenderlens.llm import queries
from tenderlens.sources.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_simhash import cluster_by_brute_force, compute_reference_fingerprint
from tests.support import get_data_dir, create_df, collect_sorted_rows


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the input (sample documents plus edge-case rows), followed by each stage's output."""
    data_dir = get_data_dir("sf0.01")
    docs_df = queries.read_table(spark, data_dir, "documents")
    high_quality_df = docs_df.join(
        queries.read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    longest_doc = (
        high_quality_df.orderBy(F.desc("n_chars"))
        .select(docs_df.columns)
        .first()
        .asDict()
    )
    edge_case_rows = [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        longest_doc,
        longest_doc | {"doc_id": None},
    ]
    edge_case_rows.append({"doc_id": -3, "text": longest_doc["text"] + " the"})
    results = [
        with_conflicting_columns(
            docs_df.union(create_df(spark, docs_df.schema, edge_case_rows))
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def texts(docs_df) -> list[tuple]:
    return collect_sorted_rows(docs_df, "doc_id", "text")


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(output_df.dtypes == outputs[0].dtypes for output_df in outputs[1:-1])


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    spark, outputs
):
    retained_ids = {doc_id for doc_id, _ in texts(outputs[1])}
    labels = collect_sorted_rows(
        queries.read_table(spark, get_data_dir("sf0.01"), "labels"), "doc_id", "quality"
    )
    confusion_matrix = Counter(
        (quality, doc_id in retained_ids) for doc_id, quality in labels
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[
        0, False
    ] and not retained_ids & {-1, -2}


def test_exact_dedup_keeps_one_row_per_text_with_max_id(outputs):
    max_id_by_text = {text: doc_id for doc_id, text in texts(outputs[1])}
    assert texts(outputs[2]) == sorted(
        (doc_id, text) for text, doc_id in max_id_by_text.items()
    )


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    input_rows = texts(outputs[2])
    clusters = cluster_by_brute_force(
        {doc_id: compute_reference_fingerprint(text) for doc_id, text in input_rows}, 4
    )
    expected = [
        (doc_id, text) for doc_id, text in input_rows if clusters[doc_id] == doc_id
    ]
    assert texts(outputs[3]) == expected and len(expected) < len(input_rows)


def test_mixing_increases_word_count_by_50_percent(outputs):
    input_rows = texts(outputs[3])
    mixed_rows = texts(outputs[4])
    words_before, words_after = (
        sum(len(text.split()) for _, text in rows) for rows in (input_rows, mixed_rows)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert set(mixed_rows) < set(input_rows) and set(Counter(mixed_rows).values()) == {
        1,
        2,
    }


def test_every_mixed_row_is_encoded(outputs):
    assert collect_sorted_rows(outputs[5], "doc_id") == collect_sorted_rows(
        outputs[4], "doc_id"
    )
    assert (
        outputs[5]
        .filter("NOT decodes_to_text OR n_tokens != size(token_ids)")
        .isEmpty()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        table_df = queries.read_table(spark, get_data_dir("sf0.001"), name)
        table_df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
