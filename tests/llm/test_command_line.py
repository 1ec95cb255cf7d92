import pytest

from tenderlens.llm.__main__ import JOBS, main
from tests.llm.corpus import create_documents_df
from tests.support import collect_sorted_rows


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_job_writes_result_to_destination(spark, tmp_path):
    create_documents_df(spark, ["a", "b", "a"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        ["exact-duplicates", f"--source={tmp_path}", f"--destination={tmp_path}/out"],
        spark,
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_rows(output_df, "doc_id", "keep_id") == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]
