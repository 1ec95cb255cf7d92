import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderlens.llm import queries, sql
from tenderlens.llm.digest_index import DigestIndex, text_digest
from tests.llm.corpus import DOCS_SCHEMA, create_documents_df, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    get_data_dir,
    get_final_plan,
    create_df,
    collect_sorted_rows,
)

DEDUP_RESULT_COLUMNS = ("doc_id", "keep_id", "kept", "group_size")


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, f"{tmp_path}/the 'index'", buckets=3)


def test_exact_duplicates_match_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert assert_matches_sql(
        queries.exact_duplicates(spark, data_dir), data_dir, sql.EXACT_DUPLICATES
    )


def test_handles_edge_case_rows(spark, index):
    long_text = "word " * 400_000
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (4, "a "), (5, "A")]
    rows += [
        (6, long_text + "x"),
        (7, long_text + "y"),
        (7, "same id"),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, rows))
    result_df = index.admit(docs_df)
    assert collect_sorted_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
        (None, None, True, 1),
        (None, 3, False, 2),
        (1, 2, False, 2),
        (2, 2, True, 2),
        (3, 3, True, 2),
        *((n, n, True, 1) for n in (4, 5, 6, 7, 7)),
    ]
    assert collect_sorted_rows(result_df.filter("doc_id = 1"), "digest") == [
        (hashlib.sha256().digest(),)
    ]
    deduplicated_df = index.deduplicate(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [n for (n,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        2,
        3,
        4,
        5,
        6,
        7,
        7,
    ]


def test_incremental_loads_keep_existing_entries_and_are_idempotent(
    spark, index, tmp_path
):
    assert index.admit(create_documents_df(spark, [])).isEmpty()
    index.admit(create_df(spark, DOCS_SCHEMA, [(1, "old"), (2, "other")]))
    spark.sql(f"DROP TABLE {index.table}")
    reopened = DigestIndex(spark, f"{tmp_path}/the 'index'", buckets=50)
    assert reopened.buckets == 3
    for _ in range(2):
        result_df = reopened.admit(
            create_df(spark, DOCS_SCHEMA, [(7, "old"), (8, "new"), (9, "new")])
        )
        assert collect_sorted_rows(result_df, *DEDUP_RESULT_COLUMNS) == [
            (7, 1, False, 1),
            (8, 9, False, 2),
            (9, 9, True, 2),
        ]
        assert collect_sorted_rows(reopened.entries(), "keep_id") == [(1,), (2,), (9,)]
    assert collect_sorted_rows(
        reopened.compacted(f"{tmp_path}/copy", 2).entries()
    ) == collect_sorted_rows(reopened.entries())


def test_index_buckets_are_sorted_and_not_shuffled_in_join(spark, index, tmp_path):
    docs_df = create_documents_df(spark, [str(n) for n in range(200)])
    index.admit(docs_df.filter("doc_id < 150"))
    files = list(Path(tmp_path, "the 'index'").glob("*.parquet"))
    bucket_digests = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(bucket_digests) == 3 and all(
        digests == sorted(digests) for digests in bucket_digests
    )

    unseen_df = index.unseen(docs_df.select(text_digest(docs_df.text).alias("digest")))
    plan = get_final_plan(unseen_df).partition("Initial Plan")[0]
    assert re.search("SortMergeJoin .* LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert unseen_df.count() == 50
