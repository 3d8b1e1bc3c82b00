"""Benchmark decontamination: detect benchmark passages in training documents.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and keeps the minimum of
every w consecutive hashes. Texts that share k + w - 1 consecutive words therefore share a fingerprint.
Documents and benchmark items are joined on their fingerprints, and each candidate match is expanded to the
full word windows around it, which are compared exactly. There are no false negatives or false positives.

The texts are read once and never shuffled, and every step runs in the JVM.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import (
    ascii_lower,
    document_key,
    expand_runs,
    runs,
    text_or_empty,
)
from cardlake.llm.frames import pack_rows, stored
from cardlake.operators.joins import skew_join

# Words are delimited by any ASCII character other than a digit or a lowercase letter.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maximum number of 64-bit rows in the broadcast bitmap filter, regardless of benchmark size.
BITMAP_ROWS = 1 << 19


@dataclass(frozen=True)
class _WinnowingParams:
    """Winnowing parameters k and w, chosen to detect every shared span of ``guarantee`` words."""

    guarantee: int

    @property
    def k(self) -> int:
        return self.guarantee // 2 + 1 if self.guarantee < 10 else self.guarantee // 2

    @property
    def w(self) -> int:
        return self.guarantee - self.k + 1

    def hashes(self, words: Column) -> Column:
        """Return the hash of the k-gram starting at each word."""
        return F.transform(
            words,
            lambda word, i: F.xxhash64(
                word, *(F.get(words, i + n) for n in range(1, self.k))
            ),
        )

    def fingerprint(self, hashes: Column, start: Column) -> Column:
        """Return the minimum of the w hashes beginning at ``start``."""
        candidates = [F.get(hashes, start + n) for n in range(self.w)]
        return F.least(*candidates) if self.w > 1 else candidates[0]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the overlap between each row of ``docs`` and the ``(item_id, text)`` items of ``benchmark``.

    Matches any ``window`` consecutive words of an item, or the whole item if it is shorter. ASCII case and
    punctuation are ignored. The result has ``document``, ``doc_id``, ``n_words``, the matched word ``spans``
    as ``(start, length)``, the number of matched words ``n_hit``, and the sorted ``item_ids``.

    Null or empty texts have no words and never match. Duplicate rows each get the same result. Items that share
    an id are listed once, and items with a null id can match but are not listed. Either input may be empty.
    Long texts are not truncated, so a text's words and hashes must fit in the memory of one task.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    windows = stored(_build_benchmark_windows(benchmark, window), "benchmark-windows")
    guarantees = {window} | {
        row.guarantee for row in windows.select("guarantee").distinct().collect()
    }
    scans = (
        _scan(docs, windows, _WinnowingParams(guarantee), window)
        for guarantee in sorted(guarantees)
    )
    scanned = stored(reduce(DataFrame.union, scans), "fingerprint-hits")

    documents = scanned.filter(
        (F.col("guarantee") == window) & (F.col("start") == 0)
    ).select("document", "n_words")
    joined = documents.join(
        _find_shared_spans(scanned.filter(F.col("context").isNotNull()), windows),
        "document",
        "left",
    )
    return joined.select(
        "document",
        F.col("document.doc_id").alias("doc_id"),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` for which `find_contamination` reports no matches."""
    flagged = (
        find_contamination(docs, benchmark, window)
        .filter(F.col("n_hit") > 0)
        .select("document")
        .distinct()
    )
    return (
        pack_rows(docs, document=document_key())
        .join(stored(flagged, "contaminated"), "document", "anti")
        .select("row.*")
    )


def _tokenize_text() -> Column:
    return F.array_remove(F.split(ascii_lower(text_or_empty()), _SEPARATOR_PATTERN), "")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per ``phrase`` and ``item_id``, with its ``length``, ``guarantee`` and ``fingerprint``.

    Short items need a smaller guarantee threshold, and each distinct threshold costs a scan of the documents.
    Thresholds are therefore successive halvings of ``window``, and a phrase is fingerprinted on its first
    ``guarantee`` words.
    """
    items = benchmark.select("item_id", _tokenize_text().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    )
    ngrams = items.withColumn("start", starts).select(
        "item_id", F.slice("words", "start", window).alias("words")
    )

    def build_fingerprint(guarantee: int) -> Column:
        winnowing = _WinnowingParams(guarantee)
        fingerprint = F.array_min(
            F.slice(winnowing.hashes(F.col("words")), 1, winnowing.w)
        )
        fields = F.struct(
            F.lit(guarantee).alias("guarantee"), fingerprint.alias("fingerprint")
        )
        return F.when(F.size("words") >= guarantee, fields)

    best_fit = F.coalesce(
        *(build_fingerprint(window >> shift) for shift in range(window.bit_length()))
    )
    phrase = F.array_join("words", " ").alias("phrase")
    phrases = ngrams.distinct().select(
        phrase, F.size("words").alias("length"), "item_id", best_fit.alias("choice")
    )
    return phrases.select("phrase", "length", "item_id", "choice.*")


def _scan(
    docs: DataFrame, windows: DataFrame, winnowing: _WinnowingParams, window: int
) -> DataFrame:
    """Return the document fingerprints that may match the benchmark, with the words from ``start`` as ``context``.

    Every document also gets a row at ``start`` 0, whose context may be null. A fingerprint is emitted where it
    becomes the minimum hash, so it covers at most w consecutive windows starting at that position.
    """
    tokenized = docs.select(
        document_key().alias("document"), _tokenize_text().alias("words")
    )
    hashed = tokenized.withColumns(
        {"n_words": F.size("words"), "hashes": winnowing.hashes(F.col("words"))}
    )
    last_start = F.greatest(F.col("n_words") - winnowing.guarantee, F.lit(0))
    start, hashes = F.col("start"), F.col("hashes")
    exploded = hashed.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
    current_min = winnowing.fingerprint(hashes, start)
    prev_min = winnowing.fingerprint(hashes, start - 1)
    is_new_min = (
        (start == 0)
        | (current_min != prev_min)
        | (F.get(hashes, start - 1) == prev_min)
    )
    fingerprints = exploded.filter(is_new_min).withColumn("fingerprint", current_min)

    bitmap = _build_fingerprint_bitmap(
        windows.filter(F.col("guarantee") == winnowing.guarantee)
    )
    probed = fingerprints.withColumn("cell", _bitmap_index()).join(
        F.broadcast(bitmap), "cell", "left"
    )
    is_candidate = F.col("bits").bitwiseAND(_bitmap_mask()) != 0
    context = F.when(
        is_candidate, F.slice("words", start + 1, winnowing.w - 1 + window)
    )
    return probed.filter(is_candidate | (start == 0)).select(
        "document",
        "n_words",
        "start",
        "fingerprint",
        F.lit(winnowing.guarantee).alias("guarantee"),
        F.lit(winnowing.w).alias("reach"),
        context.alias("context"),
    )


def _build_fingerprint_bitmap(windows: DataFrame) -> DataFrame:
    """Build a bitmap of the benchmark's fingerprints, used to filter out nearly all non-matches before the join."""
    return windows.groupBy(_bitmap_index().alias("cell")).agg(
        F.bit_or(_bitmap_mask()).alias("bits")
    )


def _bitmap_index() -> Column:
    return F.shiftright("fingerprint", 6).bitwiseAND(BITMAP_ROWS - 1)


def _bitmap_mask() -> Column:
    return F.expr("shiftleft(1L, cast(fingerprint & 63 AS int))")


def _find_shared_spans(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Join on fingerprints, expand each hit to the windows it covers, and merge the exact matches into spans.

    Many items may share a phrase, such as a common instruction. They stay in separate rows, and each is joined
    to a document only once, however often the document repeats the phrase.
    """
    join_keys = ["guarantee", "fingerprint"]
    hits = skew_join(
        candidates, windows.select(*join_keys, "length").distinct(), join_keys
    )
    shifted = hits.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    expanded = shifted.filter(
        F.col("shift") + F.col("length") <= F.size("context")
    ).select(
        "document",
        F.struct((F.col("start") + F.col("shift")).alias("start"), "length").alias(
            "span"
        ),
        F.array_join(F.slice("context", F.col("shift") + 1, "length"), " ").alias(
            "phrase"
        ),
    )
    matched = stored(
        skew_join(expanded, windows.select("phrase").distinct(), "phrase", "left_semi"),
        "occurrences",
    )
    positions = F.array_distinct(expand_runs(F.collect_set("span"))).alias("positions")
    item_matches = skew_join(
        matched.select("document", "phrase").distinct(),
        windows.select("phrase", "item_id"),
        "phrase",
    )
    items = item_matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    aggregated = (
        matched.groupBy("document").agg(positions).join(items.hint("merge"), "document")
    )
    spans = runs(F.col("positions")).alias("spans")
    return aggregated.select(
        "document", F.size("positions").alias("n_hit"), spans, "item_ids"
    )
