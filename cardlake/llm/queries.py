"""Each operator with its production settings, as a function of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Where an operator returns text,
the query reports a digest instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm import (
    collocations,
    decontamination,
    language_id,
    line_dedup,
    merkle,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    toxicity,
    url_filters,
)
from cardlake.llm.expressions import ascii_lower, text_or_empty
from cardlake.llm.model_files import save_model
from cardlake.scratch import new_scratch_path

NUM_SHARDS = 8

# Mixing weights, assigned cyclically to the sources sorted by code point.
SOURCE_WEIGHTS = (5, 2, 1)

# Vocabulary file used for token counting, located in TOKENIZER_DIR.
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

# Document columns hashed into each Merkle manifest leaf, in order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# URL filter rules as (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Maximum number of collocations reported per language.
MAX_COLLOCATIONS = 2000

# DuckDB reference query for `benchmark_overlap`.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS n, array_to_string(words[first:first + 9], ' ') AS phrase
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS starts(first)
    WHERE kind = 'item' AND len(words) > 0
), placed AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS first FROM split WHERE kind = 'document'
), ahead AS (
    SELECT id, first, list(word) OVER (PARTITION BY id ORDER BY first ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT id, first, n, array_to_string(words[1:n], ' ') AS phrase FROM ahead, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (SELECT id, item_id, unnest(range(first, first + n)) AS place FROM phrases JOIN windows USING (n, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

# DuckDB reference query for `shared_line_removal`.
SHARED_LINE_REMOVAL_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

# DuckDB reference query for `top_collocations`.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), placed AS (
    SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third FROM pieces
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM placed, unnest([first, first || ' ' || second, first || ' ' || second || ' ' || third]) AS phrases(phrase)
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING f >= 10
), cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS k FROM counts
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
), hosts AS (
    SELECT lang, array_to_string(unnest([words[:2], words[2:]]), ' ') AS phrase, f FROM counts WHERE len(words) = 3
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM hosts WHERE hosts.lang = scored.lang AND hosts.phrase = scored.phrase AND 100 * f >= 50 * a)
QUALIFY rank <= 2000
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def fit_corpus_bands(docs: DataFrame, data_dir: str) -> quality_rules.Bands:
    """Fit compression bands on the ``docs`` labelled high quality and save them to the shared scratch directory."""
    bands = quality_rules.fit_bands(
        docs, _read_labels(docs.sparkSession, data_dir, "quality")
    )
    save_model(
        docs.sparkSession,
        bands,
        new_scratch_path(docs.sparkSession, "compression-bands"),
    )
    return bands


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after scaling to nine."""
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("bigint") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    entries = read_table(spark, data_dir, "documents").select("doc_id", size, checksum)
    sharded = sharding.assign_shards_with_growth(entries, NUM_SHARDS, NUM_SHARDS + 1)
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a quarter of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    tagger = toxicity.train_from_documents(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return toxicity.tag_toxicity(docs, tagger).select(
        "doc_id", held_out, "score", _predicted_label(0.3), _as_json("spans")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams shared with benchmark items, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest ID in its connected component (Hamming distance <= 2)."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = quality_classifier.train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out, "score", _predicted_label(0.5)
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the document count, quantile and total tokens after truncation for each token length."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in at least ten documents, and return per-document line counts and a cleaned-text digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its compression ratio and whether it passes the quality rules."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    docs = read_table(spark, data_dir, "documents")
    evaluated = quality_rules.evaluate_quality(docs, fit_corpus_bands(docs, data_dir))
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", "ratio"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest language and whether it is rejected as too distant, with a quarter held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language_id.identify_language(
        docs, language_id.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, F.col("nearest").alias("lang_pred"), "score", "rejected"
    )


def tamper_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle manifest entry and verify its proof after lowercasing a third of the texts."""
    tampered_text = F.when(_in_fold(0, of=3), ascii_lower(F.col("text"))).otherwise(
        F.col("text")
    )
    presented_leaf = merkle.leaf_digest(
        *(tampered_text if name == "text" else name for name in LEAF_COLUMNS)
    )
    docs = read_table(spark, data_dir, "documents").withColumn(
        "presented", presented_leaf
    )
    sibling_hashes = F.array_join(
        F.transform("proof", lambda step: F.concat(step["before"], step["after"])), ""
    )
    manifest = merkle.build_manifest(docs, LEAF_COLUMNS, carry=["presented"]).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(sibling_hashes, 256).alias("proof_sha256"),
        merkle.compute_root_from_proof(F.col("presented"), F.col("proof")).alias(
            "folded_root"
        ),
    )
    return manifest.withColumn("verified", F.col("folded_root") == F.col("root"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the rule matching its URL, falling back to rules matching its aliases."""
    evaluated = url_filters.evaluate_urls(
        read_table(spark, data_dir, "pages"),
        url_filters.build_rule_table(spark, URL_RULES),
    )
    return evaluated.select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_by"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams and trigrams with the highest association scores in each language."""
    top_phrases = collocations.mine_collocations(
        read_table(spark, data_dir, "documents"), top=MAX_COLLOCATIONS
    )
    column_aliases = {
        "count": "a",
        "first_count": "l",
        "rest_count": "r",
        "lang_words": "n",
    }
    return top_phrases.drop("cut").withColumnsRenamed(column_aliases)


def _in_fold(fold: int, of: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _as_json(column: str) -> Column:
    return F.to_json(column).alias(column)
