import pytest

import corpus_pipeline
from airtally.llm.jaccard_join import JaccardJoin
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.llm.test_packing import assert_valid_packing
from tests.support import (
    SimulatedCrash,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
)

# Synthetic email address for testing.
EMAIL_ADDRESS = "ann.lee@example.com"


def test_applies_all_stages_and_resumes_after_crash(spark, documents, tmp_path):
    valid_rows = [
        (doc_id, generate_text(doc_id, 200), "aa") for doc_id in range(20)
    ] + [(20, generate_text(20, 20_000), None)]
    valid_rows += [
        (21, f"{generate_text(21, 50)} {EMAIL_ADDRESS}", "aa"),
        (None, generate_text(22, 30), "aa"),
    ]
    non_alpha_rows = [(30, None, "aa"), (31, "", "aa"), (32, "123 456", "aa")]
    duplicates = [
        (40, valid_rows[0][1], "aa"),
        (41, valid_rows[1][1].replace(" ", "\n"), "aa"),
        valid_rows[2],
    ]
    near_duplicates = [
        (50, f"{valid_rows[3][1]} bake", "aa"),
        (51, f"limo {valid_rows[3][1]}", "aa"),
    ]
    docs_df = with_conflicting_columns(
        documents(*valid_rows, *non_alpha_rows, *duplicates, *near_duplicates)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    output_dir = tmp_path / "output"

    with stopping_at(JaccardJoin, "classes"), pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    files_before_resume = list_data_files(output_dir)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
    assert files_before_resume and files_before_resume < list_data_files(output_dir)

    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    assert [df.count() - len(valid_rows) for df in stage_dfs] == [5, 2, 0, 0]
    texts = collect_sorted_rows(stage_dfs[-1], "doc_id", "text")
    assert [doc_id for doc_id, _ in {row[:2] for row in valid_rows} - set(texts)] == [
        21
    ]
    assert EMAIL_ADDRESS not in dict(texts)[21]
    assert_valid_packing(pieces_df.collect(), texts)


def test_empty_input_returns_empty_output(spark, documents, tmp_path):
    documents().write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("exact_dedup", [None, 1, 3]),
        ("near_dedup", [None, 1, 2, 3, 3]),
        ("pii", [None, 1, 2, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, documents, name, kept):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "the same", "aa")] * 2,
        (4, "the same"),
    ]
    docs_df = with_conflicting_columns(documents(*rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "")
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept
