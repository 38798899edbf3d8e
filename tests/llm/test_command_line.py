from pledgelake.llm.__main__ import main
from tests.llm.corpora import make_documents
from tests.support import collect_sorted


def test_writes_query_result_to_output_dir(spark, tmp_path):
    make_documents(spark, [(1, "Same"), (2, "same")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(
        [
            "exact_duplicate_groups",
            "--data",
            str(tmp_path),
            "--output",
            f"{tmp_path}/groups",
        ]
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/groups"), "doc_id", "kept"
    ) == [(1, False), (2, True)]
