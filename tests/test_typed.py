"""Test schema inference from API pages. All response bodies, including the malformed one, are synthetic."""

import json
from functools import reduce

from pyspark.sql import functions as F

from cardlake.plans.ingest import typed
from cardlake.plans.ingest.audit import flatten_cards
from cardlake.plans.ingest.schema import infer_schema
from cardlake.plans.ingest.typed import TypedRawTable, extract_undeclared_fields
from cardlake.plans.warehouse import nested
from tests.support import make_df, get_physical_plan, make_response, rows, values


def pages(spark, *bodies):
    payloads = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    return make_df(
        spark,
        "api_responses",
        [
            make_response(1, page_number, body=payload)
            for page_number, payload in enumerate(payloads, 1)
        ]
        * 2,
    )


def test_load_infers_all_field_types_and_reload_replaces_schema(spark, tmp_path):
    first_card = {
        "name": "a",
        "Name": 1,
        "name_2": True,
        "might": 3,
        "a.`b": {"c": [[1], []]},
        "": {},
        "printing": {"copies": 7},
    }
    second_card = {
        "name": 12,
        "might": 2.5,
        "printing": "none",
        "elements": [None, "F", "M"],
        "notes": [{"date": "x"}, {"date": 5}],
    }
    invalid_bodies = ['{"cards":[', "[]", {"cards": [1, {}]}, {"cards": {}}]
    table = TypedRawTable(spark, str(tmp_path))
    valid_bodies = [
        {"cards": [first_card, None]},
        {"cards": [None, second_card, {}], "total": 2},
        {},
        {"cards": None},
    ]
    table.load(pages(spark, *valid_bodies, *invalid_bodies))

    pages_df = table.pages()
    card_schema = pages_df.schema["page"].dataType["cards"].dataType.elementType
    assert {
        field.metadata["key"]: field.dataType.simpleString() for field in card_schema
    } == {
        "name": "string",
        "Name": "bigint",
        "name_2": "boolean",
        "might": "double",
        "a.`b": "struct<c:array<array<bigint>>>",
        "": "string",
        "printing": "string",
        "elements": "array<string>",
        "notes": "array<struct<date:string>>",
    }
    assert values(pages_df.select("page.total"), "total") == [2, None, None, None]
    assert values(table.set_aside(), "reason") == [
        "bad_cards",
        "bad_cards",
        "not_json",
        "not_object",
    ]
    extracted_df = extract_undeclared_fields(pages_df)
    assert rows(
        extracted_df,
        "position",
        "name",
        "might",
        "copies",
        "foil",
        "elements",
        "note_count",
        "last_note_date",
    ) == {
        (1, "a", "3", 7, None, None, None, None): 1,
        (2, "12", "2.5", None, None, "F,M", 2, "5"): 1,
        (3, *[None] * 7): 1,
    }
    assert "Python" not in get_physical_plan(extracted_df)

    table.load(pages(spark, {"other": 1.0, "serials": [1, 10**25]}))
    assert (
        table.pages().schema["page"].dataType.simpleString()
        == "struct<other:double,serials:array<decimal(38,0)>>"
    )
    assert table.pages().first().page.serials == [1, 10**25]
    assert (
        table.pages().count(),
        table.set_aside().count(),
        extract_undeclared_fields(table.pages()).count(),
    ) == (1, 0, 0)


def test_high_cardinality_keys_load_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(typed, "MOST_PATHS", 6)
    monkeypatch.setattr(nested, "MOST_COLUMNS", 4)
    bodies = [
        {"cards": [{"name": f"card {n}", f"key{n}": n, f"list{n}": [True]}]}
        for n in range(10)
    ]

    table = TypedRawTable(spark, str(tmp_path / "typed"))
    table.load(pages(spark, *bodies))
    assert values(extract_undeclared_fields(table.pages()), "name") == [
        f"card {n}" for n in range(10)
    ]
    assert values(table.pages(), "body") == list(map(json.dumps, bodies))

    tables = nested.NestedTables(spark, str(tmp_path / "nested"))
    tables.load(pages(spark, *bodies))
    assert rows(tables.cells(), "kind") == {
        ("string",): 10,
        ("number",): 10,
        ("boolean",): 10,
    }
    assert "name_string" in tables.read("cards").columns


def test_handles_documents_nested_beyond_single_pass_depth(spark, tmp_path):
    responses_df = pages(
        spark,
        {
            "cards": [
                reduce(
                    lambda acc, _: {"a": acc, "n": 1}, range(9), {"a": [2.0, 10**25]}
                )
            ]
        },
    )
    fields_by_path = {row.path: row for row in infer_schema(responses_df).collect()}
    assert len(fields_by_path) == 22 and fields_by_path[f"cards[]{'.a' * 10}[]"][
        1:
    ] == ("double", 2, 1)

    tables = nested.NestedTables(spark, str(tmp_path))
    tables.load(responses_df)
    assert (tables.read("cards").count(), values(tables.cells(), "number_value")) == (
        1,
        [1.0] * 9 + [2.0, 1e25],
    )


def test_flatten_cards_preserves_source_value_formatting(spark):
    flattened_df = flatten_cards(
        pages(spark, '{"cards":[{"name":2.0,"text":{"b":1,"a":[1.5]}}]}')
    )
    assert rows(flattened_df.select(F.col("name"), "text")) == {
        ("2.0", '{"b":1,"a":[1.5]}'): 1
    }
