import re

import pytest
from pyspark.sql import functions as F

from cardlake.llm.expressions import document_key
from cardlake.llm.frames import (
    join_selected_rows,
    exact_percentiles,
    add_running_total,
    stored,
)
from tests.llm.support import documents, listed, make_edge_case_documents
from tests.support import get_physical_plan, values


def test_join_selected_rows_shuffles_each_side_once(spark, as_if_large):
    docs = documents(spark, make_edge_case_documents(), clashing=True)
    selected_keys = stored(
        docs.filter(F.col("doc_id") > 5)
        .select(document_key().alias("document"))
        .distinct(),
        "choices",
    )
    result = join_selected_rows(docs, document_key(), selected_keys).select("row.*")
    assert len(re.findall("Exchange hashpartitioning", get_physical_plan(result))) == 2
    assert result.columns == docs.columns and values(result, "doc_id") == [
        6,
        7,
        7,
        8,
        9,
    ]


def test_running_totals_accumulate_across_blocks(spark, as_if_large):
    numbers = spark.range(100).withColumn("parity", F.col("id") % 2)
    result = add_running_total(
        numbers, "parity", F.floor(F.col("id") / 7), ["id"], F.col("id"), "before"
    )
    assert {row["id"]: row["before"] for row in listed(result)} == {
        n: sum(range(n % 2, n, 2)) for n in range(100)
    }


def test_exact_percentiles_match_builtin_percentile(spark):
    group = F.when(F.col("id") == 0, 9).when(F.col("id") > 10, F.col("id") % 3)
    value = 1 + F.pmod(F.xxhash64("id"), F.lit(700)) / 9000
    probabilities = [0.0, 0.003, 0.5, 0.997, 1.0]
    expected = (
        spark.range(2000)
        .filter(group.isNotNull())
        .groupBy(group)
        .agg(F.percentile(value, probabilities))
        .collect()
    )
    result = exact_percentiles(spark.range(2000), group, value, probabilities)
    assert result == {
        key: pytest.approx(percentiles, rel=1e-12) for key, percentiles in expected
    }
