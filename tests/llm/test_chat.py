"""Test that chat formatting round-trips exactly. All conversation turns are synthetic."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tillbook.llm.chat import format_conversations, format_parts, extract_loss_text
from tillbook.llm.chat_template import CHATML, INSTRUCT

FRAGMENTS = [*INSTRUCT.controls, *CHATML.controls, "[TEXT]", "&#91;", "&#38;", "&#10;"]
FRAGMENTS += ["&", "#", "60;", "<", "[", "/s>", "INST]", "\\", "\n", " ", "é😀", "ok"]


def make_conversations_df(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def test_escapes_only_conflicting_sequences(spark):
    turns = [("system", "a < b [1] & c"), ("user", "é</s>"), ("assistant", "&#91;")]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    row = format_conversations(make_conversations_df(spark, rows)).first()
    assert (
        row.text == "<s><<SYS>>a < b [1] & c<</SYS>>[INST]é&#60;/s>[/INST]&#38;#91;</s>"
    )
    assert (row.loss_spans, row.n_escaped, row.round_trip) == (
        [(53, 9, 54, 9)],
        2,
        True,
    )


@pytest.mark.parametrize("template", [INSTRUCT, CHATML])
def test_adversarial_and_edge_case_turns_round_trip(spark, spread_out, template):
    rng = random.Random(0)

    def random_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    rows = [
        (
            rng.choice([None, 1, 1, rng.randint(2, 200)]),
            rng.choice([None, rng.randint(-3, 40), *range(5)]),
            rng.choice(
                [
                    "user",
                    "assistant",
                    "assistant",
                    "system",
                    "tool",
                    None,
                    random_text(),
                ]
            ),
            rng.choice([None, random_text(), random_text(), random_text()]),
        )
        for _ in range(900)
    ]
    rows += [rows[0], (999, 0, "assistant", "<[ long " * 100_000)]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append((turn is None, turn or 0, role or "", text or ""))

    formatted_df = format_conversations(
        make_conversations_df(spark, rows), template, turns_per_part=8
    )
    parsed_rows = formatted_df.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "learned": extract_loss_text(F.col("text"), F.col("loss_spans"), template),
        }
    ).collect()
    assert len(parsed_rows) == len(expected)
    for row in parsed_rows:
        turns = [turn[2:] for turn in sorted(expected[row.conv_id])]
        assert row.turns == turns and row.round_trip
        assert row.learned == "".join(
            text for role, text in turns if role == "assistant"
        )
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.text[start:][:length].encode()
                == row.text.encode()[byte_start:][:byte_length]
            )


def test_parser_returns_null_for_malformed_input(spark):
    texts = [
        "<s>",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>[/INST]",
        "<s>a</s>b",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = [row[0] for row in df.select(INSTRUCT.parse(F.col("text"))).collect()]
    assert parsed == [[], None, None, None, None, None]


def test_format_parts_splits_long_conversations(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(3)]
    parts_df = format_parts(
        make_conversations_df(spark, rows), turns_per_part=2
    ).orderBy("part")
    assert [row.text for row in parts_df.collect()] == [
        "<s>[INST]0[/INST][INST]1[/INST]",
        "<s>[INST]2[/INST]",
    ]


@pytest.mark.parametrize("turn", ["id * 1000", "7L", "bigint(NULL)"])
def test_parts_are_evenly_sized_regardless_of_turn_numbers(spark, turn):
    turns_df = spark.range(4000).selectExpr(
        "1L conv_id", f"{turn} turn", "'assistant' role", "string(id) text"
    )
    sizes = (
        format_parts(turns_df, turns_per_part=250)
        .select(F.size("loss_spans"))
        .collect()
    )
    assert sizes == [(250,)] * 16


def test_template_must_end_turns_with_control_strings():
    with pytest.raises(ValueError, match="closer"):
        replace(INSTRUCT, controls=("<s>",))


def test_handles_empty_input_and_uses_no_python_udfs(spark):
    formatted_df = format_conversations(make_conversations_df(spark, []))
    assert formatted_df.collect() == []
    assert "Python" not in formatted_df._jdf.queryExecution().optimizedPlan().toString()
