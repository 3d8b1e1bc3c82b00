"""End-to-end tests for each CLI command, from input table to output directory."""

import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cardlake.llm import cli
from cardlake.llm.queries import TOKENIZER_FILE
from tests.llm.support import generate_text, write_corpus
from tests.support import run_concurrently

CLEAN_DOCS = [(n, generate_text(n, 80), "en", "ab"[n % 2]) for n in range(24)]

# Synthetic documents in a second language that share a footer and a made-up toxic word.
OUTLIER_DOCS = [
    (
        n,
        f"{generate_text(n, 80, 'cjqxz', 'yé')} zzgrokk\nall rights reserved",
        "xx",
        "c",
    )
    for n in range(24, 36)
]
DOCS = [*CLEAN_DOCS, *OUTLIER_DOCS, (36, CLEAN_DOCS[0][1].upper(), "en", "c")]
LABELS = [(n, int(lang == "en"), int(lang == "xx")) for n, _, lang, _ in DOCS]

COMMANDS = {
    "filter": ["filter --min-words 81"],
    "bands": [
        "fit-bands --labels @labels.parquet --column quality",
        "filter --min-words 81 --bands @bands0",
    ],
    "urls": ["filter-urls --rules @rules.parquet --docs @pages.parquet"],
    "audit": ["manifest", "audit --manifest @audit0 --root {root}"],
    "collocations": ["collocations --top 1"],
    "ordered": ["shard --shards 2 --mixed"],
    "dedup": ["dedup"],
    "lines": ["dedup-lines --keep-first"],
    "decontaminate": ["decontaminate --benchmark @benchmark.parquet"],
    "mix": ['mix --weights {"a":1} --max-epochs 2'],
    "shard": ["shard --shards 3 --key source"],
    "tokens": ["count-tokens --tokenizer {tokenizer}"],
    "toxicity": [
        "train-toxicity --labels @labels.parquet --column toxic",
        "score --kind toxicity --model @toxicity0",
    ],
    "quality": [
        "train-quality --labels @labels.parquet --column quality",
        "score --kind quality --model @quality0",
    ],
    "language": ["train-language", "score --kind language --model @language0"],
}


@pytest.fixture(scope="module")
def written(request, spark, tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("commands")
    pages = [(1, "http://spam.test/"), (2, "http://fine.test/")]
    write_corpus(
        work_dir,
        documents=DOCS,
        labels=LABELS,
        benchmark=[(1, generate_text(3, 12))],
        pages=pages,
    )
    pq.write_table(
        pa.table(dict(action=["block"], host=["spam.test"], path=["/"])),
        work_dir / "rules.parquet",
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def run_commands(name: str) -> list[dict]:
        for step, command in enumerate(COMMANDS[name]):
            if "{root}" in command:
                command = command.format(
                    root=pq.read_table(work_dir / "audit0")["root"][0]
                )
            subcommand, _, options = command.partition(" ")
            args = f"{subcommand} --docs @documents.parquet --out @{name}{step} {options}".split()
            cli.main(
                [
                    arg.replace("@", f"{work_dir}/").replace(
                        "{tokenizer}", tokenizer_path
                    )
                    for arg in args
                ]
            )
        return pq.read_table(work_dir / f"{name}{step}").to_pylist()

    return run_concurrently(request, run_commands)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("filter", range(24, 36)),
        ("bands", range(24, 36)),
        ("ordered", range(37)),
        ("dedup", range(36)),
        ("decontaminate", [n for n in range(37) if n != 3]),
        ("mix", [*range(0, 24, 2)] * 2),
    ],
)
def test_command_keeps_expected_documents(written, name, kept):
    assert Counter(row["doc_id"] for row in written[name].result()) == Counter(kept)


@pytest.mark.parametrize("name", ["lines"])
def test_line_dedup_keeps_only_first_footer(written, name):
    assert [
        row["doc_id"] for row in written[name].result() if "all rights" in row["text"]
    ] == [24]


@pytest.mark.parametrize("name", ["shard"])
def test_assigns_each_source_to_one_shard(written, name):
    result = written[name].result()
    assert (
        len(result) == len(DOCS)
        and len({(row["source"], row["shard"]) for row in result}) == 3
    )


@pytest.mark.parametrize("name", ["tokens"])
def test_token_histogram_counts_every_document(written, name):
    assert sum(row["n_documents"] for row in written[name].result()) == len(DOCS)


@pytest.mark.parametrize("name, high", [("toxicity", "xx"), ("quality", "en")])
def test_saved_classifier_separates_classes(written, name, high):
    confusion_matrix = Counter(
        (row["lang"] == high, row["score"] >= 0.5) for row in written[name].result()
    )
    assert set(confusion_matrix) == {
        (True, True),
        (False, False),
    } and confusion_matrix.total() == len(DOCS)


@pytest.mark.parametrize("name", ["language"])
def test_saved_language_model_identifies_training_languages(written, name):
    assert {(row["lang"], row["nearest"]) for row in written[name].result()} == {
        ("en", "en"),
        ("xx", "xx"),
    }


@pytest.mark.parametrize(
    "name, column, expected",
    [
        ("urls", "page_id", [2]),
        ("audit", "status", ["intact"] * len(DOCS)),
        ("collocations", "phrase", ["all rights reserved"]),
    ],
)
def test_command_writes_expected_output(written, name, column, expected):
    assert [row[column] for row in written[name].result()] == expected
