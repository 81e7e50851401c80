import pytest

import corpus_pipeline
from halfstar.llm.__main__ import main
from halfstar.llm.tokens import read_tokens
from tests.llm.corpus import write_corpus


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch):
    folder = write_corpus(tmp_path, documents=[(i, "text") for i in range(6)])
    conditions = {
        "first": "doc_id > 0",
        "second": "assert_true(doc_id < 5, 'stopped') IS NULL",
        "third": "doc_id < 5",
    }
    started_stages = []

    def make_stage(name):
        def filter_docs(spark, docs, folder):
            started_stages.append(name)
            return docs.filter(conditions[name])

        return name, filter_docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage(name) for name in conditions]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, folder, f"{folder}/out")
    conditions["second"] = "doc_id != 2"
    result_df = corpus_pipeline.run(spark, folder, f"{folder}/out")
    assert sorted(row.doc_id for row in result_df.collect()) == [1, 3, 4]
    assert started_stages == ["first", "second", "second", "third"]

    corpus_pipeline.run(spark, folder)
    assert started_stages[4:] == list(conditions)


def test_cli_writes_token_files_to_job_folder(spark, tmp_path):
    folder = write_corpus(tmp_path, documents=[(2, "two words"), (1, None)])
    main(
        [
            "pack_tokens",
            folder,
            "--job-folder",
            f"{folder}/job",
            "--output",
            f"{folder}/report",
        ]
    )
    for df in (
        read_tokens(spark, f"{folder}/job/tokens"),
        spark.read.load(f"{folder}/report"),
    ):
        rows = df.select("doc_id", "start", "n_tokens").collect()
        assert sorted(rows) == [(1, 0, 1), (2, 1, 3)]
