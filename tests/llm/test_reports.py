"""End-to-end tests for the reports and the corpus pipeline."""

import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cardlake.llm import queries
from tests.llm.support import (
    SCHEMAS,
    collect_by_id,
    documents,
    listed,
    make_edge_case_documents,
    generate_text,
    make_corpus_with_rare_long_texts,
    write_corpus,
)
from tests.support import read_rows, rows, run_concurrently, values

REPORTS = {
    report.__name__: report
    for report in (
        queries.shard_manifest,
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.simhash_groups,
        queries.quality_scores,
        queries.token_length_histogram,
        queries.source_mix,
        queries.shared_line_removal,
        queries.compression_verdicts,
        queries.language_predictions,
        queries.tamper_check,
        queries.url_verdicts,
        queries.top_collocations,
        corpus_pipeline.run,
    )
}
REFERENCE_SQL = {
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "shared_line_removal": queries.SHARED_LINE_REMOVAL_SQL,
    "top_collocations": queries.TOP_COLLOCATIONS_SQL,
}


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))
    return run_concurrently(
        request, lambda name: REPORTS[name](spark, data_dir).collect()
    )


@pytest.fixture(scope="module")
def on_odd(request, spark, tmp_path_factory):
    label_rows = [(n, n % 2, n // 2 % 2) for n in range(1, 10)] + [
        (None, 1, 1),
        (6, None, None),
        (6, 1, 0),
    ]
    tables = dict(
        documents=make_edge_case_documents(),
        labels=label_rows,
        benchmark=[(1, generate_text(7, 20)), (None, None)],
    )
    tables["pages"] = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example.org/es/", "<p>"),
        (3, "no address", None),
    ]
    data_dir = write_corpus(tmp_path_factory.mktemp("odd"), **tables)
    return run_concurrently(
        request, lambda name: listed(REPORTS[name](spark, data_dir))
    )


@pytest.mark.parametrize("name", REPORTS)
def test_empty_tables_produce_no_rows(on_empty, name):
    assert not on_empty[name].result()


@pytest.mark.parametrize("name", REPORTS)
def test_edge_case_tables_produce_no_unexpected_nulls(on_odd, name):
    result = on_odd[name].result()
    nullable_columns = {
        "doc_id",
        "component_id",
        "source",
        "n_chars",
        "reason",
        "ratio",
        "rule",
        "alias_group",
        "blocked_by",
    }
    assert (
        result
        and {column for row in result for column, value in row.items() if value is None}
        <= nullable_columns
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(REFERENCE_SQL[name]).to_arrow_table()
    actual = REPORTS[name](spark, sample_dir).toArrow()
    assert actual.column_names == expected.column_names and rows(actual) == rows(
        expected
    )


@pytest.mark.parametrize(
    "name, table, truth, guess, fold, folds",
    [
        ("toxicity_scores", "labels", "toxic", "predicted", 2, 4),
        ("quality_scores", "labels", "quality", "predicted", 1, 3),
        ("language_predictions", "documents", "lang", "lang_pred", 2, 4),
    ],
)
def test_models_have_high_per_class_recall_on_held_out_documents(
    spark, sample_dir, name, table, truth, guess, fold, folds
):
    predictions = collect_by_id(REPORTS[name](spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(n).encode()) % folds == fold)
        for n, row in predictions.items()
    )
    held_out = [
        row
        for row in read_rows(sample_dir, table)
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label, count in Counter(row[truth] for row in held_out).items():
        assert (
            sum(
                predictions[row["doc_id"]][guess] == label
                for row in held_out
                if row[truth] == label
            )
            >= 0.9 * count
        )


@pytest.fixture(scope="module")
def on_flipped(request, spark, tmp_path_factory):
    """Run each report on two corpora that differ only in held-out labels and languages, to detect label leakage."""
    data_dirs = []
    for flip in (False, True):
        docs, label_rows = [], []
        for n in range(60):
            flip_quality, flip_toxic_and_lang = (
                flip and zlib.crc32(str(n).encode()) % folds == fold
                for fold, folds in ((1, 3), (2, 4))
            )
            docs.append(
                (
                    n,
                    generate_text(n, 40) + " zzgrokk" * (n % 2),
                    "ab"[n % 2 ^ flip_toxic_and_lang],
                )
            )
            label_rows.append((n, n % 2 ^ flip_quality, n % 2 ^ flip_toxic_and_lang))
        data_dirs.append(
            write_corpus(
                tmp_path_factory.mktemp("flipped"), documents=docs, labels=label_rows
            )
        )
    return run_concurrently(
        request,
        lambda name: [rows(REPORTS[name](spark, data_dir)) for data_dir in data_dirs],
    )


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "quality_scores", "language_predictions"]
)
def test_held_out_labels_do_not_affect_scores(on_flipped, name):
    baseline, flipped = on_flipped[name].result()
    assert baseline == flipped


@pytest.fixture(scope="module")
def staged(request, spark, tmp_path_factory):
    data_dir = write_corpus(
        tmp_path_factory.mktemp("stages"), benchmark=[(1, generate_text(7, 20))]
    )

    def run_stage(name: str):
        stage = dict(corpus_pipeline.STAGES)[name]
        stage(
            spark, documents(spark, make_edge_case_documents(), clashing=True), data_dir
        ).write.parquet(f"{data_dir}/{name}")
        return pq.read_table(f"{data_dir}/{name}")

    return run_concurrently(request, run_stage)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [6, 6, 7, 7, 8, None]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7, 7, 8, 9, None]),
        ("benchmark_decontamination", [1, 2, 3, 4, 5, 6, 6, 7, 9, None]),
        ("sharding", [1, 2, 3, 4, 5, 6, 6, 7, 7, 8, 9, None]),
    ],
)
def test_stage_handles_edge_case_documents(staged, name, kept):
    result = staged[name].result()
    assert values(result, "doc_id") == kept and set(values(result, "document")) == {
        "extra"
    }


@pytest.mark.parametrize("name", ["source_mixing"])
def test_mixing_edge_cases_upsamples_small_sources_three_times(staged, name):
    doc_counts = Counter(values(staged[name].result(), "doc_id"))
    assert [doc_counts[n] for n in range(1, 10)] == [0, 0, 0, 3, 3, 3, 6, 1, 3]


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    clean_docs = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(60)]
    bad_docs = [
        (100, "too short"),
        (101, "spam " * 300),
        (102, clean_docs[5][1].upper()),
        (103, generate_text(500, 200)),
    ]
    data_dir = write_corpus(tmp_path, benchmark=[(1, generate_text(500, 15))])
    docs = documents(spark, clean_docs + bad_docs, clashing=True)
    ids_by_stage = []
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(values(docs, "doc_id"))
    assert (
        ids_by_stage[:3] == [[*range(60), 102, 103], [*range(60), 103], [*range(60)]]
        and ids_by_stage[3] == ids_by_stage[4]
    )
    assert list(
        Counter(n % 3 for n in ids_by_stage[3])[source] for source in range(3)
    ) == pytest.approx([37.5, 15, 7.5], abs=1)
    assert len(rows(docs, "shard", "slot")) == len(ids_by_stage[4])


def test_quality_stage_fits_on_all_labelled_documents(spark, tmp_path):
    texts, long_ids = make_corpus_with_rare_long_texts(spark)
    data_dir = write_corpus(
        tmp_path, documents=texts, labels=[(n, 1, 0) for n, _ in texts]
    )
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )
    assert [n for n in values(filtered_df, "doc_id") if n in long_ids] == long_ids
