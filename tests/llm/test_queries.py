import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from halfstar.llm import queries
from halfstar.llm.tables import TABLE_COLUMNS, read_corpus_table
from halfstar.sources.storage import write_table
from tests.comparison import assert_rows_equal, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)

EQUIVALENT_SQL = {
    queries.archive_pages: queries.ARCHIVE_PAGES_SQL,
    queries.nearest_vectors: queries.NEAREST_VECTORS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
    queries.filter_interactions: queries.FILTER_INTERACTIONS_SQL,
    queries.hard_negatives: queries.HARD_NEGATIVES_SQL,
}
DOCUMENT_QUERIES = [
    queries.mix_sources,
    queries.quality_scores,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.license_notices,
    queries.pack_tokens,
    queries.shuffled_shards,
]


@pytest.fixture(scope="module")
def folders(tmp_path_factory, small_folder):
    vectors = [
        [1.0, 2.0],
        None,
        [float("nan"), 1.0],
        [None, 1.0],
        [0.0, 0.0],
        *[[-0.3, 0.7]] * 14,
    ]
    edge_case_folder = write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (i, text, None, [None, "", "b"][i % 3])
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        labels=[(1, 0, 1), (3, 1, 0), (4, None)],
        benchmark=[
            (10, "two words"),
            (9, "Two"),
            (9, "again " * 12),
            (None, "one"),
            (2, None),
        ],
        pages=[(i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS * 2)],
        embeddings=[
            (50 * i, vector, [0, 1, 9, None][i % 4]) for i, vector in enumerate(vectors)
        ],
    )
    null_folder = write_corpus(
        tmp_path_factory.mktemp("null_corpus"), documents=[(None,), (None,)]
    )
    empty_folder = write_corpus(tmp_path_factory.mktemp("empty_corpus"))
    return {
        "small": small_folder,
        "odd": edge_case_folder,
        "nulls": null_folder,
        "empty": empty_folder,
    }


def run_all(spark, jobs, folder):
    with ThreadPoolExecutor(len(jobs)) as pool:
        return list(pool.map(lambda job: job(spark, folder).toArrow(), jobs))


@pytest.mark.parametrize("tables", ["small", "odd", "empty"])
def test_queries_match_equivalent_sql(spark, folders, tables):
    results = run_all(spark, EQUIVALENT_SQL, folders[tables])
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(f"{folders[tables]}/{name}.parquet").create_view(
                name
            )
        for result, sql in zip(results, EQUIVALENT_SQL.values(), strict=True):
            expected = pa.table(connection.sql(sql))
            assert result.schema.names == expected.schema.names
            assert result.schema.types == expected.schema.types
            assert_rows_equal(result, to_tuples(expected))


@pytest.mark.parametrize(
    ("tables", "n_rows"), [("odd", 20), ("nulls", 2), ("empty", 0)]
)
def test_queries_return_one_row_per_document(spark, folders, tables, n_rows):
    *results, packed = run_all(
        spark, [*DOCUMENT_QUERIES, corpus_pipeline.run], folders[tables]
    )
    assert [result.num_rows for result in results] == [n_rows] * len(DOCUMENT_QUERIES)
    assert packed.schema.names == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_shuffled_shards_reports_document_sizes_and_checksums(spark, folders):
    report_df = queries.shuffled_shards(spark, folders["odd"])
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS * 2]
    expected = [
        (i, len(text) + 8, zlib.crc32(text), "rows", 0, None)
        for i, text in enumerate(texts)
    ]
    assert_rows_equal(report_df.drop("shard"), expected)
    assert_rows_equal(report_df.select("shard"), [(shard,) for shard in range(20)])
    assert [
        dtype for _, dtype in report_df.dtypes[1:]
    ] == "bigint bigint string int bigint int".split()


def test_source_weights_cycle_5_2_1_in_name_order(spark, tmp_path):
    n_docs = {"B": 10, "a": 200, "é": 100, None: 290}
    sources = [source for source, n in n_docs.items() for _ in range(n)]
    rows = [(i, "two\twords", None, source) for i, source in enumerate(sources)]
    mix_df = queries.mix_sources(spark, write_corpus(tmp_path, documents=rows))
    # The first source is capped at 40 words. The rest of the 1,800-word budget is split 2:1:5.
    targets = {"B": 40, "a": 440, "é": 220, None: 1100}
    assert_rows_equal(
        mix_df.groupBy("source", "source_size", "target").sum("taken"),
        [
            (source, 2 * n_docs[source], float(n_words), n_words)
            for source, n_words in targets.items()
        ],
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {i: generate_words(i, 80) for i in range(60)}
    texts |= {100 + i: [f"BUY{i}!!!"] * 50 for i in range(30)}
    texts |= {
        200: texts[1],
        201: mutate_words(texts[2], 0.05, 0),
        202: generate_words(70, 40) + generate_words(71, 12),
    }
    rows = [
        (i, " ".join(words), None, f"source{i % 2}", None) for i, words in texts.items()
    ]
    folder = write_corpus(
        tmp_path,
        documents=[*rows, rows[0]],
        labels=[(i, int(i < 100)) for i in range(0, 130, 2)],
        benchmark=[(1, " ".join(generate_words(71, 30)))],
    )
    docs, id_counts_by_stage = read_corpus_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(TABLE_COLUMNS["documents"])
        docs = write_table(
            stage(spark, with_conflicting_columns(docs), folder), folder, name
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    filtered, deduplicated, decontaminated, mixed, packed = id_counts_by_stage
    assert filtered == Counter([0, *range(60), 200, 201, 202])
    assert deduplicated == Counter([*range(60), 202]) and decontaminated == Counter(
        range(60)
    )
    assert mixed == packed == Counter([*range(60), *range(0, 60, 2)])


def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path):
    rows = [(i, text, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[3], (None, "one", None, None), (None, "no id", None, None)]
    folder = write_corpus(
        tmp_path, documents=rows, benchmark=[(None, "two words"), (1, None)]
    )
    docs = with_conflicting_columns(read_corpus_table(spark, folder, "documents"))

    def count_ids_by_stage(docs):
        stages = [
            lambda spark, folder, stage=stage: stage(spark, docs, folder)
            for _, stage in corpus_pipeline.STAGES
        ]
        return [
            Counter(result["doc_id"].to_pylist())
            for result in run_all(spark, stages, folder)
        ]

    input_counts = Counter(row[0] for row in rows)
    filtered, deduplicated, decontaminated, mixed, packed = count_ids_by_stage(docs)
    assert filtered == packed == input_counts
    assert deduplicated == Counter([0, *range(3, 10), None])
    assert decontaminated == input_counts - Counter([4])
    assert input_counts <= mixed <= input_counts + input_counts
    assert count_ids_by_stage(docs.limit(0)) == [Counter()] * 5


@pytest.mark.parametrize(("score", "n_kept"), [(0.3, 20), (0.29999, 0)])
def test_quality_threshold_is_inclusive(spark, folders, monkeypatch, score, n_kept):
    monkeypatch.setattr(queries, "quality_score", lambda *_: F.lit(score))
    docs = read_corpus_table(spark, folders["odd"], "documents")
    assert (
        corpus_pipeline.keep_good_quality(spark, docs, folders["odd"]).count() == n_kept
    )
