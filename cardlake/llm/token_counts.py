"""Exact corpus token counts for any context limit, from a single tokenization pass.

The corpus is tokenized once and aggregated into a histogram of document lengths. The histogram is small,
because its lengths are distinct and sum to at most the total token count. Its suffix sums give the total,
every quantile, and the number of tokens retained when documents are truncated at any limit.
"""

import base64
import math
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import apply_text_udf
from cardlake.llm.frames import add_running_total, stored

# Pre-tokenization regex for byte-level BPE. Possessive quantifiers keep long runs off the backtracking stack.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

# Matches just before the last character of a long whitespace run, where SPLIT_PATTERN always splits.
_LONG_WHITESPACE_SPLIT_PATTERN = (
    r"(?=\p{White_Space}\P{White_Space})(?<=\p{White_Space}{1000})"
)
_LONG_TEXT_THRESHOLD = 100_000


def token_count(tokenizer_file: str) -> Column:
    """Count the tokens in ``text``, excluding special tokens. Null text counts as 0.

    The file must be a ``.tiktoken`` rank table, a Hugging Face ``.json`` tokenizer or a SentencePiece ``.model``.
    It is read on the driver and shipped with the tasks, so executors only need the matching tokenizer package.
    """
    path = Path(tokenizer_file)
    loaders = {
        ".tiktoken": _make_tiktoken_counter,
        ".json": _make_huggingface_counter,
        ".model": _make_sentencepiece_counter,
    }
    if path.suffix not in loaders:
        raise ValueError(f"{path.name} is none of {', '.join(loaders)}.")
    loader = loaders[path.suffix]
    content = path.read_bytes()

    def make_batch_counter():
        count_tokens = loader(content)
        return lambda texts: list(map(count_tokens, texts))

    return apply_text_udf(make_batch_counter, "bigint")


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with ``n_documents`` and cumulative totals.

    ``documents_at_least`` and ``tokens_at_least`` cover documents of this length or longer. ``quantile`` is the
    fraction of documents of this length or shorter. ``truncated_tokens`` is how many of the ``total_tokens`` remain
    when all ``total_documents`` are truncated to this length.

    All rows are counted, including duplicates, and IDs are ignored. Null or empty texts have length 0, and long
    texts are encoded in full. Empty input returns no rows.
    """
    lengths = docs.select(token_count(tokenizer_file).alias("n_tokens"))
    counts = stored(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents")),
        "length-histogram",
    )
    length = F.col("n_tokens")
    doc_count = F.col("n_documents")
    n_lengths, *totals = counts.agg(
        F.count("*"), F.sum(doc_count), F.sum(length * doc_count)
    ).first()
    total_documents, total_tokens = (
        F.lit(total or 0).cast("bigint") for total in totals
    )

    cumulative = counts.withColumn("corpus", F.lit(0))
    bucket = -F.floor(length / (math.isqrt(n_lengths) + 1))
    cumulative = add_running_total(
        cumulative, "corpus", bucket, [length.desc()], doc_count, "longer"
    )
    cumulative = add_running_total(
        cumulative,
        "corpus",
        bucket,
        [length.desc()],
        length * doc_count,
        "longer_tokens",
    )
    return cumulative.select(
        length,
        doc_count,
        (F.col("longer") + doc_count).alias("documents_at_least"),
        (F.col("longer_tokens") + length * doc_count).alias("tokens_at_least"),
        (1 - F.col("longer") / total_documents).alias("quantile"),
        (total_tokens - F.col("longer_tokens") + length * F.col("longer")).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut`` and ``tokens_kept`` for each ``context_limit``. An empty histogram returns no rows."""
    limit = F.col("context_limit")
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))).cast("array<bigint>"))
    )
    # Suffix sums decrease with length, so max() selects the one at the first length above the limit.
    long_doc_count, long_doc_tokens = (
        F.max(F.when(F.col("n_tokens") > limit, F.col(column)).otherwise(0))
        for column in ("documents_at_least", "tokens_at_least")
    )
    tokens_kept = F.max("total_tokens") - long_doc_tokens + long_doc_count * limit
    return with_limits.groupBy(limit).agg(
        long_doc_count.alias("documents_cut"), tokens_kept.alias("tokens_kept")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering that fraction of documents."""
    with_probabilities = histogram.withColumn(
        "share", F.explode(F.lit(sorted(set(probabilities))).cast("array<double>"))
    )
    documents_at_most = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("n_documents")
    )
    candidates = with_probabilities.filter(
        documents_at_most / F.col("total_documents") >= F.col("share")
    )
    return candidates.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def _make_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import regex
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(text: str) -> int:
        chunks = (
            regex.split(_LONG_WHITESPACE_SPLIT_PATTERN, text)
            if len(text) > _LONG_TEXT_THRESHOLD
            else [text]
        )
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_tokens


def _make_huggingface_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _make_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
