import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from cardlake.llm.model_files import load_model, save_model
from cardlake.llm.queries import read_table
from cardlake.llm.quality_rules import (
    DEFAULT_BANDS,
    Bands,
    drop_low_quality,
    fit_bands,
    evaluate_quality,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    labels,
    listed,
    make_edge_case_documents,
    generate_text,
    make_corpus_with_rare_long_texts,
)
from tests.support import get_physical_plan, rows, setting, values

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple:
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    n_repeat_words = sum(
        any(counts[trigram] > 1 for trigram in trigrams[max(0, i - 2) : i + 1])
        for i in range(len(words))
    )
    n_dup_lines = sum(
        bool(split_words(line)) and line in lines[:i] for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        n_dup_lines,
        n_repeat_words,
    )


def random_encoded_text(n_words: int) -> str:
    """Generate random base64 data as space-separated words of 60 characters."""
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(45)).decode() for _ in range(n_words)
    )


def test_counts_match_reference(spark):
    rng = random.Random(1)
    parts = ["a ", "b ", "A ", "é ", "#", "<😀> ", "\n", "\r\n", " ", "\x1c", "\x0b"]
    docs = make_edge_case_documents() + [
        (n, "".join(rng.choices(parts, k=n % 70))) for n in range(100, 400)
    ]
    quality_df = evaluate_quality(documents(spark, docs, clashing=True))
    assert rows(quality_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (row[0], *reference_counts(row[1])) for row in docs
    )
    assert "Exchange" not in get_physical_plan(quality_df) and len(
        set(quality_df.columns)
    ) == len(quality_df.columns)


def test_prose_of_any_length_is_kept(spark):
    docs = [
        (n, generate_text(n, n)) for n in (50, 51, 100, 200, 500, 2000, 10_000, 100_000)
    ]
    assert values(evaluate_quality(documents(spark, docs)), "kept") == [True] * len(
        docs
    )


def test_low_quality_texts_have_expected_rejection_reasons(spark):
    templated_text = " ".join(
        f"the_same_long_beginning_of_every_entry_{n}" for n in range(60)
    )
    texts_by_reason = {
        "too_short": generate_text(1, 49),
        "repeated_words": generate_text(2, 20) + f" {generate_text(3, 20)}" * 3,
        "repetitive": templated_text,
        "incompressible": random_encoded_text(80),
        "bad_chunks": f"{random_encoded_text(60)} {templated_text}",
    }
    result = collect_by_id(
        evaluate_quality(documents(spark, list(enumerate(texts_by_reason.values()))))
    )
    assert [result[n]["reason"] for n in range(len(texts_by_reason))] == list(
        texts_by_reason
    )
    assert [result[n]["base_failed"] for n in range(len(texts_by_reason))] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_drop_low_quality_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents(), clashing=True)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        6,
        6,
        7,
        7,
        8,
        None,
    ]


@pytest.fixture(scope="module")
def fitted(spark):
    """Return bands fitted on half the labelled documents, and results for held-out rows that pass the base rules."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    labels_df = labels_df.select("doc_id", F.col("quality").alias("label"))
    is_held_out = F.col("doc_id") % 2 == 1
    bands = fit_bands(docs, labels_df.filter(~is_held_out))
    return bands, listed(
        evaluate_quality(
            docs.join(labels_df.filter(is_held_out), "doc_id"), bands
        ).filter("NOT base_failed")
    )


def test_fitted_bands_generalize_to_held_out_documents(fitted):
    pass_rates = [
        np.mean([row["kept"] for row in fitted[1] if row["label"] == label])
        for label in (0, 1)
    ]
    assert pass_rates[0] <= 0.3 and pass_rates[1] >= 0.98


def test_compression_filter_matches_reference(fitted):
    (bands, result), compress = (
        fitted,
        zstandard.ZstdCompressor(level=3, write_content_size=False).compress,
    )
    for row in result:
        text, size = row["text"].encode(), bands.chunk_bytes
        min_ratio, max_ratio = (
            np.interp(np.log(len(text)), np.log(bands.n_bytes), bounds)
            for bounds in (bands.lowest, bands.highest)
        )
        chunks = [
            text[:end][-size:]
            for end in range(size, len(text) + size, size)
            if len(text) >= size
        ]
        n_bad_chunks = sum(
            not bands.chunk_limits[0]
            <= len(compress(chunk)) / size
            <= bands.chunk_limits[1]
            for chunk in chunks
        )
        assert row["ratio"] == len(compress(text)) / len(text)
        assert row["kept"] == (
            min_ratio <= row["ratio"] <= max_ratio and n_bad_chunks <= 0.4 * len(chunks)
        )


def test_bands_round_trip(spark, fitted, tmp_path):
    save_model(spark, fitted[0], str(tmp_path / "bands"))
    assert (
        load_model(spark, Bands, str(tmp_path / "bands")) == fitted[0] != DEFAULT_BANDS
    )


def test_fit_bands_falls_back_to_defaults_with_few_examples(spark):
    labels_df = labels(spark, [(n, 1) for n in range(10)] + [(None, 1), (6, None)])
    assert (
        fit_bands(
            documents(spark, make_edge_case_documents(), clashing=True), labels_df
        )
        == DEFAULT_BANDS
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_fit_bands_counts_each_distinct_positive_example_once(spark, broadcast):
    texts, long_ids = make_corpus_with_rare_long_texts(spark)
    duplicates = [(21_000 + n, texts[0][1]) for n in range(500)]
    label_rows = [(n, 1) for n, _ in texts + duplicates] + [(30_000, 0)]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        bands = fit_bands(
            documents(spark, [*texts, *duplicates, (30_000, generate_text(1, 80))]),
            labels(spark, label_rows),
        )

    compress = zstandard.ZstdCompressor(level=3, write_content_size=False).compress
    ratios = {}
    for _, text in texts:
        ratios.setdefault(len(text), []).append(
            len(compress(text.encode())) / len(text)
        )
    relative_bounds = np.quantile(
        [r for group in ratios.values() for r in np.array(group) / np.median(group)],
        [0.003, 0.997],
    )
    limits = dict(zip(bands.n_bytes, zip(bands.lowest, bands.highest)))
    assert len(ratios[len(texts[long_ids[0]][1])]) == 5
    for length, group in ratios.items():
        assert limits[length] == pytest.approx(
            np.median(group) * relative_bounds, rel=1e-12
        )
