"""Find frequent phrases in a corpus using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is partitioned into a few shards, which are scanned cyclically, one per *step*. Single words are counted
from the first step. A longer phrase is activated after the step in which both of its subphrases (the phrase
without its first word and without its last) have reached the threshold. It is then counted for exactly one cycle,
alongside phrases of all other lengths. Counting ends when no phrase is active.

Candidates are never materialized, as that would require a cross join of all frequent words. Instead, each scan tests
phrases against Bloom filters of those that have reached the threshold. A false positive activates a phrase early or
unnecessarily, but is consistent across tasks and steps. The phrase still gets exactly one cycle, so counts are exact.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.expressions import valid_utf8_text
from cardlake.llm.frames import stored
from cardlake.scratch import IterationState, new_scratch_path

UNDETERMINED_LANGUAGE = "und"

# Characters that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(PHRASE_DELIMITERS),
)

# The key is the phrase and language joined by a newline. There are so many counters that every extra column is costly.
_COUNTS_SCHEMA = "key binary, count bigint, last_step int"

_BATCH_BYTES = 1 << 22
_FILTER_BYTES_PER_PHRASE = 2
_NEVER_STEP = np.iinfo(np.int16).max


class _FrequentPhraseFilter(NamedTuple):
    """A Bloom filter of the phrases of ``n_words`` words that reached the threshold in ``step``."""

    n_words: int
    step: int
    cells: Broadcast


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    shards: int = 3,
    filter_bytes: int = 1 << 24,
) -> DataFrame:
    """Return each ``phrase`` of up to ``longest`` words whose ``count`` within a ``lang`` is at least ``min_count``.

    ASCII letters are lowercased. Text is split into segments on `PHRASE_DELIMITERS`, then into words on spaces and
    tabs. Occurrences may overlap. ``n_words`` is the phrase length and ``reached`` is the step in which the count
    reached ``min_count``. The empty phrase holds the total word count of its language.

    Each broadcast Bloom filter is capped at ``filter_bytes``. If more than ``filter_bytes / 2`` phrases reach the
    threshold in one step, later steps count some phrases unnecessarily; the result is unaffected.

    A null ``lang`` becomes 'und'. Null or empty texts have no words, duplicate rows are each counted, and ids and
    other columns are ignored. Long texts are not truncated and need about twenty times their size in memory. Empty
    input produces no rows.
    """
    if not 1 <= shards < 64 or min(min_count, longest, filter_bytes // 8) < 1:
        raise ValueError(
            "Take 1 to 63 shards, a count and a length of at least 1, and filters of at least 8 bytes."
        )
    corpus = _shard_texts(docs, shards)
    state = IterationState(docs.sparkSession)
    filters = []
    counters = None
    step = 0
    final_step = shards - 1
    while step <= final_step:
        shard = corpus.filter(F.col("shard") == step % shards).drop("shard")
        tallies = shard.mapInArrow(
            _make_phrase_counter(list(filters), step, shards, longest), _COUNTS_SCHEMA
        )
        counters, _ = state.advance(
            _advance(counters, tallies, step, min_count), F.count("*")
        )
        newly_frequent = _decode_phrase_keys(
            counters.filter(F.col("reached") == step)
        ).filter(F.col("n_words").between(1, longest - 1))
        for n_words, count in newly_frequent.groupBy("n_words").count().collect():
            n_bytes = min(count * _FILTER_BYTES_PER_PHRASE + 8, filter_bytes)
            cells = _build_bloom_filter(
                newly_frequent.filter(F.col("n_words") == n_words),
                n_words,
                n_bytes // 8,
            )
            filters.append(
                _FrequentPhraseFilter(
                    n_words, step, docs.sparkSession.sparkContext.broadcast(cells)
                )
            )
            final_step = step + shards
        step += 1
    for bloom in filters:
        bloom.cells.destroy()
    return stored(_decode_phrase_keys(counters), "frequent-phrases")


def _shard_texts(docs: DataFrame, shards: int) -> DataFrame:
    """Write the texts partitioned by ``shard`` and read them back, so that each step scans only one partition."""
    lang = F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    )
    shard = ((F.monotonically_increasing_id() + F.spark_partition_id()) % shards).cast(
        "int"
    )
    sharded = docs.select(
        lang.alias("lang"),
        valid_utf8_text().cast("binary").alias("text"),
        shard.alias("shard"),
    )
    path = new_scratch_path(docs.sparkSession, "phrase-shards")
    sharded.write.parquet(path, partitionBy="shard", compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def _decode_phrase_keys(counters: DataFrame) -> DataFrame:
    parts = F.split(F.col("key").cast("string"), "\n", 2)
    n_words = F.regexp_count(parts[0], F.lit("[^ ]+"))
    decoded_columns = {"lang": parts[1], "phrase": parts[0], "n_words": n_words}
    return counters.withColumns(decoded_columns).select(
        *decoded_columns, "count", "reached"
    )


def _advance(
    counters: DataFrame | None, tallies: DataFrame, step: int, min_count: int
) -> DataFrame:
    """Merge a step's counts into the counters, and prune phrases that finished their cycle below the threshold."""
    new_counts = tallies.withColumn("reached", F.lit(None).cast("int"))
    combined = new_counts if counters is None else new_counts.unionByName(counters)
    merged = combined.groupBy("key").agg(
        F.sum("count").alias("count"),
        F.max("last_step").alias("last_step"),
        F.coalesce(F.max("reached"), F.when(F.sum("count") >= min_count, step)).alias(
            "reached"
        ),
    )
    return merged.filter(F.col("reached").isNotNull() | (F.col("last_step") > step))


class _TokenBatch:
    """The concatenated tokens of a batch of texts, with a separator token after each segment."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        normalized = [
            text.translate(_NORMALIZATION_TABLE).replace(b"\n", b" \n ") + b" \n"
            for text in texts.to_pylist()
        ]
        token_lists = pc.split_pattern(pa.array(normalized, pa.binary()), " ")
        words = token_lists.flatten().dictionary_encode()
        self._langs = langs.dictionary_encode()
        self._vocabulary = words.dictionary
        ids = words.indices.to_numpy()
        is_non_empty = ids != pc.index(self._vocabulary, b"").as_py()
        self._ids = ids[is_non_empty]
        self._lang_ids = self._langs.indices.to_numpy().repeat(
            pc.list_value_length(token_lists).to_numpy()
        )[is_non_empty]
        self._word_hashes, self._lang_hashes = map(
            _hash_values, (self._vocabulary, self._langs.dictionary)
        )
        self.is_word = self._ids != pc.index(self._vocabulary, b"\n").as_py()

    def hashes(self, starts: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the language and phrase at each position in ``starts``."""
        hashes = self._lang_hashes[self._lang_ids[starts]]
        for offset in range(n_words):
            hashes = (
                hashes ^ self._word_hashes[self._ids[starts + offset]]
            ) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def tally(
        self, starts: np.ndarray, n_words: int, last_steps: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the distinct phrases at ``starts``, each with its count and last active step."""
        word_columns = {
            f"word{offset}": self._ids[starts + offset] for offset in range(n_words)
        }
        occurrences = pa.table(
            {
                "lang": self._lang_ids[starts],
                "last_step": last_steps.astype(np.int32),
                **word_columns,
            }
        )
        grouped = occurrences.group_by(occurrences.column_names, use_threads=False)
        for counts in grouped.aggregate([([], "count_all")]).to_batches():
            words = [
                self._vocabulary.take(counts[column]) for column in word_columns
            ] or [pa.repeat(b"", len(counts))]
            lang = self._langs.dictionary.cast(pa.binary()).take(counts["lang"])
            key = pc.binary_join_element_wise(
                pc.binary_join_element_wise(*words, b" "), lang, b"\n"
            )
            yield pa.record_batch(
                {
                    "key": key,
                    "count": counts["count_all"],
                    "last_step": counts["last_step"],
                }
            )


def _make_phrase_counter(
    filters: list[_FrequentPhraseFilter], step: int, shards: int, longest: int
):
    """Return a ``mapInArrow`` function that counts a partition's phrases, of any length, that are active in ``step``."""

    def count_active_phrases(tokens: _TokenBatch) -> Iterator[pa.RecordBatch]:
        # For each token position, the step after which the phrase starting there was activated.
        activation_steps = np.where(tokens.is_word, np.int16(-1), np.int16(_NEVER_STEP))
        for n_words in range(1, longest + 1):
            starts = np.flatnonzero(activation_steps != _NEVER_STEP)
            active_starts = starts[activation_steps[starts] + shards >= step]
            for phrase_length in (0, 1) if n_words == 1 else (n_words,):
                yield from tokens.tally(
                    active_starts,
                    phrase_length,
                    activation_steps[active_starts] + shards,
                )
            length_filters = [bloom for bloom in filters if bloom.n_words == n_words]
            if not any(
                bloom.n_words >= n_words and bloom.step + shards >= step
                for bloom in filters
            ):
                return
            threshold_steps = np.full(len(activation_steps) + 1, _NEVER_STEP, np.int16)
            cell, bits = _bloom_probes(tokens.hashes(starts, n_words))
            # Use the earliest matching filter, so that a later one cannot shift a phrase's counting cycle.
            for bloom in length_filters:
                cells = bloom.cells.value
                is_match = cells[_scale_cell_index(cell, len(cells))] & bits == bits
                threshold_steps[starts[is_match]] = bloom.step
                starts = starts[~is_match]
                cell = cell[~is_match]
                bits = bits[~is_match]
            activation_steps = np.maximum(threshold_steps[:-1], threshold_steps[1:])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                yield from count_active_phrases(_TokenBatch(*sub_batch.columns))

    return count_partition


def _build_bloom_filter(phrases: DataFrame, n_words: int, n_cells: int) -> np.ndarray:
    """Build a blocked Bloom filter on the executors. Each phrase sets up to four bits in one 64-bit cell."""

    def compute_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in _split_batch(batch):
                cell, bits = _bloom_probes(
                    _TokenBatch(*sub_batch.columns).hashes(
                        np.arange(len(sub_batch)) * (n_words + 1), n_words
                    )
                )
                yield pa.record_batch(
                    {
                        "cell": _scale_cell_index(cell, n_cells),
                        "bits": bits.view(np.int64),
                    }
                )

    probes = phrases.select("lang", F.col("phrase").cast("binary")).mapInArrow(
        compute_probes, "cell bigint, bits bigint"
    )
    merged = probes.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return cells.view(np.uint64)


def _bloom_probes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 32-bit cell selector and the bit mask within that cell for each hash."""
    bits = np.zeros_like(hashes)
    for shift in np.arange(0, 24, 6, dtype=np.uint64):
        bits |= np.uint64(1) << (hashes >> shift & np.uint64(63))
    return hashes >> np.uint64(32), bits


def _scale_cell_index(cell: np.ndarray, n_cells: int) -> np.ndarray:
    return (cell * np.uint64(n_cells) >> np.uint64(32)).view(np.int64)


def _hash_values(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_pylist()),
        np.uint64,
        len(values),
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of ``(lang, text)`` rows into slices of about `_BATCH_BYTES`."""
    end_offsets = np.cumsum(
        pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64
    )
    _, start_rows, row_counts = np.unique(
        end_offsets // _BATCH_BYTES, return_index=True, return_counts=True
    )
    return map(batch.slice, start_rows, row_counts)
