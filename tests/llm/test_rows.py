import pytest
from pyspark.sql import functions as F

from tenderlens.llm.rows import get_top_k_by_weight, deduplicate_by_keys
from tests.support import get_final_plan, create_df, settings, collect_sorted_rows


@pytest.mark.parametrize("limit", [0, 1, 17, 150, 1000])
def test_top_k_by_weight_matches_full_sort(spark, limit):
    rows = [(n, 1 + 1000 // (n % 100 + 1)) for n in range(200)]
    top_k_df = get_top_k_by_weight(
        create_df(spark, "n int, weight int", rows), F.col("weight"), limit, "n"
    )
    assert collect_sorted_rows(top_k_df) == sorted(
        sorted(rows, key=lambda row: (-row[1], row[0]))[:limit]
    )


def test_deduplicate_by_keys_shuffles_each_input_once(spark):
    df = create_df(
        spark,
        "id int, key string",
        [(1, "a"), (1, "a"), (1, "b"), (None, "a"), (2, "a")],
    )
    key_columns = [F.xxhash64("key"), F.col("id")]
    deduplicated_df = deduplicate_by_keys(
        df, key_columns, df.filter("key = 'a' AND NOT id <=> 2").select(*key_columns)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_final_plan(deduplicated_df)
            .partition("Initial Plan")[0]
            .count("Exchange")
            == 2
        )
    assert collect_sorted_rows(deduplicated_df) == [(None, "a"), (1, "a")]
