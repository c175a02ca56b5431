"""Tests for linking tool calls to results. All chat turns, including malformed ones, are synthetic."""

import json
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import array_join, col, parse_json

from tests.comparison import assert_rows_equal
from tests.llm.samples import with_clashing_columns
from tests.plan_shapes import get_formatted_plan
from viewledger.llm.json_schema import find_violations
from viewledger.llm.tool_calls import link_messages, build_transcripts
from viewledger.sources.frames import create_small_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def tool_call(call_id, *depends_on, name="add", arguments=(("a", 1),)):
    arguments = arguments if isinstance(arguments, str) else dict(arguments)
    return {
        "name": name,
        "depends_on": list(depends_on),
        "id": call_id,
        "arguments": arguments,
    }


def message_turn(turn, role, text):
    return turn, role, text, None, None


def tool_call_turn(turn, *calls):
    return turn, "assistant", None, json.dumps(calls, indent=1), None


def tool_result_turn(turn, call_id):
    return turn, "tool", f"result {turn}", None, call_id


def make_random_call_graph() -> list[dict]:
    rng = random.Random(0)
    ids = [f"c{i}" for i in range(30)]
    calls = [
        tool_call(ids[i], *rng.sample(ids[:i], min(i, 2))) for i in range(len(ids))
    ]
    return rng.sample(calls, len(calls))


CONVERSATIONS = {
    1: [
        message_turn(0, "user", 'Sum "é"\n'),
        tool_call_turn(
            1,
            tool_call("y", "x"),
            tool_call("x", arguments='{"z": {"k": null, "b": [1.50]}, "a": 2}'),
        ),
        tool_result_turn(2, "y"),
        message_turn(3, "user", "Well?"),
        tool_result_turn(5000, "x"),
        tool_call_turn(5001, tool_call("x", "y")),
        tool_result_turn(5002, "x"),
    ],
    2: [
        tool_call_turn(
            0,
            tool_call("a", "b"),
            tool_call("b", "a"),
            tool_call("c", "later"),
            tool_call("d", name="mul"),
        ),
        tool_call_turn(
            1,
            tool_call("later", arguments=()),
            tool_call(None),
            tool_call("e", arguments="{broken"),
        ),
        *[
            tool_result_turn(2, call_id)
            for call_id in ("a", "b", "c", "d", "e", "stray", None)
        ],
        (3, "assistant", "x", "[{cut off", None),
    ],
    3: [tool_call_turn(0, *make_random_call_graph())],
    4: [
        *[tool_call_turn(0, tool_call("x"))] * 5,
        message_turn(1, "user", "Again?"),
        *[tool_result_turn(2, "x")] * 3,
    ],
    None: [
        message_turn(2, "user", "x" * 300_000),
        *[message_turn(1, None, "same")] * 2,
        message_turn(None, "user", None),
    ],
}


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (conv_id, *turn) for conv_id, turns in CONVERSATIONS.items() for turn in turns
    ]
    return with_clashing_columns(create_small_df(spark, rows[::-1], TURNS_SCHEMA))


@pytest.fixture(scope="module")
def linked(log):
    return link_messages(log, TOOL_SCHEMAS)


@pytest.fixture(scope="module")
def messages(linked):
    rows_by_conv_id = defaultdict(list)
    for row in sorted(linked.collect(), key=lambda row: row.position):
        rows_by_conv_id[row.conv_id].append(row)
    return rows_by_conv_id


def test_every_turn_becomes_one_canonical_message(linked, messages):
    for conv_id, turns in CONVERSATIONS.items():
        assert [row.position for row in messages[conv_id]] == list(range(len(turns)))
        for row in messages[conv_id]:
            options = {
                "sort_keys": True,
                "separators": (",", ":"),
                "ensure_ascii": False,
            }
            assert row.message == json.dumps(json.loads(row.message), **options)
    assert [row.turn for row in messages[None]] == [None, 1, 1, 2]
    assert not re.search("Python|Pandas|Arrow", get_formatted_plan(linked))


def test_results_follow_their_calls_in_dependency_order(messages):
    assert [row.turn for row in messages[1]] == [0, 1, 5000, 2, 3, 5001, 5002]
    assert not any(row.problems for row in messages[1])
    assert json.loads(messages[1][1].message)["tool_calls"] == [
        {"arguments": {"a": 2, "z": {"b": [1.5], "k": None}}, "id": "x", "name": "add"},
        {"arguments": {"a": 1}, "depends_on": ["x"], "id": "y", "name": "add"},
    ]


def test_calls_are_topologically_sorted(messages):
    seen = set()
    for call in json.loads(messages[3][0].message)["tool_calls"]:
        assert seen.issuperset(call.get("depends_on", ()))
        seen.add(call["id"])
    assert len(seen) == 30


def test_reports_problems_without_dropping_malformed_data(messages):
    assert sorted(problem for row in messages[2] for problem in row.problems) == [
        "a: dependency cycle",
        "b: dependency cycle",
        "c: unmet dependency",
        "d: unknown tool",
        "e: unreadable arguments",
        "later: $.a: required",
        "later: no result",
        "no result",
        "result without an id",
        "stray: result without a call",
        "unreadable calls",
    ]
    serialized = "".join(row.message for row in messages[2])
    assert "{broken" in serialized and "cut off" in serialized


def test_duplicate_calls_match_results_one_to_one(messages):
    assert [row.turn for row in messages[4]] == [0] * 5 + [2] * 3 + [1]
    assert [row.problems for row in messages[4]] == [[]] * 3 + [
        ["x: no result"]
    ] * 2 + [[]] * 4


def test_splits_long_conversations_into_parts(log, messages):
    transcripts = (
        build_transcripts(link_messages(log, TOOL_SCHEMAS, max_messages=3))
        .orderBy("part")
        .collect()
    )
    assert [part.n_messages for part in transcripts if part.conv_id == 1] == [4, 3]
    for conv_id, rows in messages.items():
        parts = [part for part in transcripts if part.conv_id == conv_id]
        reassembled = [
            message for part in parts for message in json.loads(part.json)["messages"]
        ]
        assert reassembled == [json.loads(row.message) for row in rows]
        problems = [problem for part in parts for problem in part.problems]
        assert problems == [problem for row in rows for problem in row.problems]


def calls_and_results(part) -> tuple[list[str], list[str]]:
    part_messages = json.loads(part.json)["messages"]
    call_ids = [
        call["id"]
        for message in part_messages
        for call in message.get("tool_calls", ())
    ]
    return sorted(call_ids), sorted(
        message["tool_call_id"]
        for message in part_messages
        if "tool_call_id" in message
    )


def test_results_stay_in_the_same_part_as_their_calls(log, messages):
    split_df = link_messages(log, TOOL_SCHEMAS, max_messages=1)
    parts = build_transcripts(split_df).where("conv_id = 1").orderBy("part").collect()
    assert [part.part for part in parts] == [0, 1, 2, 3]
    expected = [[], ["x", "y"], [], ["x"]]
    assert list(map(calls_and_results, parts)) == list(zip(expected, expected))
    unsplit_rows = [
        (conv_id, row.position, row.message)
        for conv_id, rows in messages.items()
        for row in rows
    ]
    assert_rows_equal(split_df.select("conv_id", "position", "message"), unsplit_rows)


def test_splits_many_duplicate_calls_into_parts_with_their_results(spark):
    rows = [
        (1, *tool_call_turn(0, tool_call("x"))),
        (1, *tool_result_turn(1, "x")),
    ] * 2500
    split_df = link_messages(create_small_df(spark, rows, TURNS_SCHEMA), TOOL_SCHEMAS)
    parts = build_transcripts(split_df).orderBy("part").collect()
    expected = [["x"] * n_calls for n_calls in (1024, 1024, 452)]
    assert list(map(calls_and_results, parts)) == list(zip(expected, expected))
    assert [
        row.position for row in split_df.orderBy("part", "position").collect()
    ] == list(range(5000))


def test_message_text_is_shuffled_once(linked):
    plan = get_formatted_plan(build_transcripts(linked))
    assert len(re.findall(r"\) Exchange\nInput .*\b(message|buf)#", plan)) == 1


def test_handles_empty_table_without_tool_columns(spark):
    empty_df = create_small_df(spark, [], TURNS_SCHEMA).drop(
        "tool_calls", "tool_call_id"
    )
    assert_rows_equal(build_transcripts(link_messages(empty_df, {})), [])


def test_json_schema_validation(spark):
    schema = {
        "type": "object",
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "unit": {"enum": ["°C", 5]},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "minLength": 2, "pattern": "^a"},
            },
        },
    }
    cases = {
        '{"n": 9.0, "unit": "\\u00b0C", "tags": ["ab"]}': "",
        '{"n": null, "unit": 5, "tags": "no list"}': "",
        "[]": "$: type",
        '{"N": 1}': "$: additionalProperties",
        '{"n": "3", "unit": "5"}': "$.n: type, $.unit: enum",
        '{"n": 0.5}': "$.n: type, $.n: minimum",
        '{"tags": ["b", 7, 8]}': (
            "$.tags: maxItems, $.tags[]: pattern, $.tags[]: minLength, $.tags[]: type"
        ),
    }
    violations = array_join(find_violations(parse_json("text"), schema), ", ")
    result_df = create_small_df(spark, zip(cases), "text string").select(
        "text", violations
    )
    assert_rows_equal(result_df, list(cases.items()))
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(col("value"), {"oneOf": []})
