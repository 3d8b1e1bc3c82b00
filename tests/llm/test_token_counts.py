import base64
import math
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tiktoken

from cardlake.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from tests.llm.support import documents, listed, make_edge_case_documents, generate_text
from tests.support import rows, values

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DOCS = make_edge_case_documents() + [
    (n, generate_text(n % 40, n % 40 * 17)) for n in range(100)
]
DOCS += [(0, "it's  <|endoftext|> \n\n x \n"), (0, "a" + " \n" * 60_000 + " b")]


def vocabulary(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def lengths():
    lines = Path(vocabulary("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return sorted(len(encoding.encode_ordinary(row[1] or "")) for row in DOCS)


@pytest.fixture(scope="module")
def histogram(spark):
    return length_histogram(
        documents(spark, DOCS, clashing=True), vocabulary("byte_bpe_50k.tiktoken")
    )


def test_histogram_matches_reference(histogram, lengths):
    assert sorted(listed(histogram), key=lambda row: row["n_tokens"]) == [
        {
            "n_tokens": length,
            "n_documents": count,
            "documents_at_least": sum(other >= length for other in lengths),
            "tokens_at_least": sum(other for other in lengths if other >= length),
            "quantile": pytest.approx(
                sum(other <= length for other in lengths) / len(lengths)
            ),
            "truncated_tokens": sum(min(other, length) for other in lengths),
            "total_documents": len(lengths),
            "total_tokens": sum(lengths),
        }
        for length, count in Counter(lengths).items()
    ]


def test_truncated_totals_and_quantiles_match_reference(histogram, lengths):
    limits = [0, 1, lengths[50], 512, 2048, 10**9]
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert rows(truncated_totals(histogram, limits)) == Counter(expected_totals)
    expected_quantiles = [
        (p, lengths[max(0, math.ceil(p * len(lengths)) - 1)]) for p in probabilities
    ]
    assert rows(length_quantiles(histogram, probabilities)) == Counter(
        expected_quantiles
    )


def test_supports_json_and_sentencepiece_tokenizers(spark, lengths):
    files = {"json": "byte_bpe_50k.json", "pieces": "piece_bpe_32k.model"}
    token_counts = documents(spark, DOCS).select(
        *(token_count(vocabulary(file)).alias(name) for name, file in files.items())
    )
    token_counts = token_counts.toArrow()
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=vocabulary(files["pieces"])
    )
    assert values(token_counts, "json") == lengths
    assert values(token_counts, "pieces") == sorted(
        len(tokenizer.encode(row[1] or "")) for row in DOCS
    )


def test_counts_tokens_in_long_whitespace_run(spark):
    docs = documents(spark, [(1, " " * 2_000_000 + "x")])
    assert (
        docs.select(token_count(vocabulary("byte_bpe_50k.tiktoken"))).first()[0]
        == 2_000_000
    )
