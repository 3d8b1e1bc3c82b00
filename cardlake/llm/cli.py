"""Command-line interface to the corpus operators, for ``python -m cardlake.llm`` and ``spark-submit``.

Each command reads a Parquet table of documents and writes to a new folder, so commands can be chained.
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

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
from cardlake.llm.model_files import load_model, save_model
from cardlake.session import build_session

# Maps each model type to its class and scoring function.
_MODELS = {
    "toxicity": (toxicity.Tagger, toxicity.tag_toxicity),
    "quality": (quality_classifier.QualityModel, quality_classifier.score_quality),
    "language": (language_id.LanguageModel, language_id.identify_language),
}

_OPTIONS = {
    "--docs": dict(required=True, help="Parquet table with doc_id and text"),
    "--out": dict(required=True, help="new folder for the result"),
    "--min-words": dict(
        type=int, default=50, help="fewest words of a document that is kept"
    ),
    "--bands": dict(
        help="folder that fit-bands wrote; without it only gross junk is dropped"
    ),
    "--shingle": dict(type=int, default=3, help="words in a shingle"),
    "--max-distance": dict(
        type=int, default=2, help="most bits in which linked fingerprints differ"
    ),
    "--min-documents": dict(
        type=int, default=10, help="a line goes if this many documents have it"
    ),
    "--keep-first": dict(
        action="store_true", help="keep the first occurrence of each such line"
    ),
    "--benchmark": dict(required=True, help="Parquet table with item_id and text"),
    "--window": dict(
        type=int,
        default=10,
        help="consecutive shared words that contaminate a document",
    ),
    "--weights": dict(
        type=json.loads,
        required=True,
        help='JSON object by source, such as {"web": 5, "books": 2}',
    ),
    "--share": dict(
        type=float,
        default=1.0,
        help="words of the mix, as a share of those of the corpus",
    ),
    "--max-epochs": dict(type=int, default=3, help="most readings of one document"),
    "--seed": dict(type=int, default=0, help="decides the order within each source"),
    "--shards": dict(type=int, required=True, help="number of shards"),
    "--key": dict(default="doc_id", help="column that decides the shard"),
    "--mixed": dict(
        action="store_true",
        help="keep the order of the mix that wrote the documents; shards by id",
    ),
    "--columns": dict(
        nargs="+",
        default=["doc_id", "text"],
        help="columns that the manifest commits to, in order",
    ),
    "--group": dict(
        default="lang", help="column whose values each get a tree of their own"
    ),
    "--manifest": dict(required=True, help="folder that the command manifest wrote"),
    "--root": dict(
        required=True, help="the root digest, from a source that is trusted"
    ),
    "--rules": dict(
        required=True, help="Parquet table with action (allow or block), host and path"
    ),
    "--redirects": dict(
        help="Parquet table with the url and target of each redirect that the crawler met"
    ),
    "--min-count": dict(type=int, default=10, help="fewest occurrences of a phrase"),
    "--longest": dict(type=int, default=3, help="most words in a phrase"),
    "--top": dict(type=int, help="phrases to keep for each language; all if left out"),
    "--tokenizer": dict(required=True, help="local .tiktoken, .json or .model file"),
    "--labels": dict(
        required=True, help="Parquet table with doc_id and a column of 0 and 1"
    ),
    "--column": dict(default="label", help="name of that column"),
    "--kind": dict(
        choices=list(_MODELS), required=True, help="what the model was trained for"
    ),
    "--model": dict(required=True, help="folder that a training command wrote"),
}


def run_filter(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that are too short, too repetitive or incompressible."""
    bands = (
        load_model(docs.sparkSession, quality_rules.Bands, args.bands)
        if args.bands
        else quality_rules.DEFAULT_BANDS
    )
    quality_rules.drop_low_quality(
        docs, bands=bands, min_words=args.min_words
    ).write.parquet(args.out)


def run_fit_bands(docs: DataFrame, args: argparse.Namespace) -> None:
    """Fit the compression bands for the filter command from labeled documents (1 = high quality)."""
    save_model(
        docs.sparkSession,
        quality_rules.fit_bands(docs, _read_labels(docs.sparkSession, args)),
        args.out,
    )


def run_filter_urls(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop rows whose url is blocked, either directly by a rule or through an alias."""
    rules, redirects = (
        path and docs.sparkSession.read.parquet(path)
        for path in (args.rules, args.redirects)
    )
    url_filters.drop_blocked(docs, rules, redirects).write.parquet(args.out)


def run_dedup(docs: DataFrame, args: argparse.Namespace) -> None:
    """Deduplicate documents, keeping one per cluster of near duplicates."""
    simhash.drop_near_duplicates(docs, args.shingle, args.max_distance).write.parquet(
        args.out
    )


def run_dedup_lines(docs: DataFrame, args: argparse.Namespace) -> None:
    """Remove lines that are duplicated across many documents."""
    bitmaps = line_dedup.build_keep_bitmaps(
        docs, args.min_documents, keep_first=args.keep_first
    )
    line_dedup.apply_bitmaps(docs, bitmaps).write.parquet(args.out)


def run_decontaminate(docs: DataFrame, args: argparse.Namespace) -> None:
    """Drop documents that contain a benchmark passage."""
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    decontamination.drop_contaminated(docs, benchmark, args.window).write.parquet(
        args.out
    )


def run_mix(docs: DataFrame, args: argparse.Namespace) -> None:
    """Downsample and upsample documents to match the given weight for each source."""
    mix = mixing.mix_sources(
        docs, args.weights, args.share, args.max_epochs, seed=args.seed
    )
    mixing.select_mixed_documents(docs, mix).write.parquet(args.out)


def run_shard(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write one folder of shuffled documents per shard."""
    if args.mixed:
        order = mixing.reading_order(docs, seed=args.seed)
        sharded = mixing.join_document_rows(
            sharding.assign_shards(order, args.shards, args.key, "mix_offset"), docs
        )
    else:
        sharded = sharding.assign_shards(docs, args.shards, args.key)
    sharding.write_shards(sharded, args.out)


def run_manifest(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the Merkle manifest: the root digest and an inclusion proof for each row."""
    merkle.build_manifest(docs, args.columns, args.group).write.parquet(args.out)


def run_audit(docs: DataFrame, args: argparse.Namespace) -> None:
    """Verify each id's rows against a manifest with the given root digest, and write the results."""
    merkle.audit(
        docs, docs.sparkSession.read.parquet(args.manifest), args.root, args.columns
    ).write.parquet(args.out)


def run_collocations(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write the highest-scoring collocations for each value of the lang column."""
    collocations.mine_collocations(
        docs, args.min_count, args.longest, top=args.top
    ).write.parquet(args.out)


def run_count_tokens(docs: DataFrame, args: argparse.Namespace) -> None:
    """Write a histogram of document token counts, with quantiles and truncated totals."""
    token_counts.length_histogram(docs, args.tokenizer).write.parquet(args.out)


def run_train_toxicity(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a toxicity tagger on labeled documents (1 = toxic)."""
    save_model(
        docs.sparkSession,
        toxicity.train_from_documents(docs, _read_labels(docs.sparkSession, args)),
        args.out,
    )


def run_train_quality(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a quality classifier on labeled documents (1 = high quality)."""
    model = quality_classifier.train_quality_model(
        docs, _read_labels(docs.sparkSession, args)
    )
    save_model(docs.sparkSession, model, args.out)


def run_train_language(docs: DataFrame, args: argparse.Namespace) -> None:
    """Train a language identifier on documents that have a lang value."""
    save_model(docs.sparkSession, language_id.train_language_model(docs), args.out)


def run_score(docs: DataFrame, args: argparse.Namespace) -> None:
    """Add a trained model's prediction to each document."""
    model_class, score_fn = _MODELS[args.kind]
    score_fn(
        docs, load_model(docs.sparkSession, model_class, args.model)
    ).write.parquet(args.out)


_COMMANDS = {
    "filter": (run_filter, ["--min-words", "--bands"]),
    "fit-bands": (run_fit_bands, ["--labels", "--column"]),
    "filter-urls": (run_filter_urls, ["--rules", "--redirects"]),
    "dedup": (run_dedup, ["--shingle", "--max-distance"]),
    "dedup-lines": (run_dedup_lines, ["--min-documents", "--keep-first"]),
    "decontaminate": (run_decontaminate, ["--benchmark", "--window"]),
    "mix": (run_mix, ["--weights", "--share", "--max-epochs", "--seed"]),
    "shard": (run_shard, ["--shards", "--key", "--mixed", "--seed"]),
    "manifest": (run_manifest, ["--columns", "--group"]),
    "audit": (run_audit, ["--manifest", "--root", "--columns"]),
    "collocations": (run_collocations, ["--min-count", "--longest", "--top"]),
    "count-tokens": (run_count_tokens, ["--tokenizer"]),
    "train-toxicity": (run_train_toxicity, ["--labels", "--column"]),
    "train-quality": (run_train_quality, ["--labels", "--column"]),
    "train-language": (run_train_language, []),
    "score": (run_score, ["--kind", "--model"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake.llm")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in ["--docs", "--out", *options]:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.command(spark.read.parquet(args.docs), args)


def _read_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.labels)
        .select("doc_id", args.column)
        .toDF("doc_id", "label")
    )
