"""Tests for preference pair formatting. All conversations are synthetic."""

from itertools import compress

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.preferences import format_preferences
from shelfcast.llm.tokenizer_files import BYTE_BPE_FILE, read_tokenizer
from tests.llm.corpora import generate_text

END, END_ID = "<|endoftext|>", 50_256
PROMPT_MESSAGES = [("system", "Be brief."), ("user", "2+2?")]


def render_messages(*messages):
    return "".join(f"<|{role}|>\n{text}{END}" for role, text in messages)


def make_message_rows(conv_id, messages, step=1):
    return [(conv_id, i * step, role, text) for i, (role, text) in enumerate(messages)]


def formatted(spark, turns, pairs, **options):
    extra_columns = dict.fromkeys(
        ("pair", "place", "position", "chosen", "message"), F.lit("extra")
    )
    turns = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    pairs = spark.createDataFrame(
        pairs, "pair_id string, chosen_id long, rejected_id long"
    )
    return format_preferences(
        turns.withColumns(extra_columns), pairs.withColumns(extra_columns), **options
    ).collect()


def test_common_prefix_becomes_prompt_and_only_assistant_turns_are_unmasked(spark):
    chosen = [("assistant", "4"), ("user", "Sure?"), ("assistant", f"Yes {END} really")]
    rejected = [("assistant", "5"), ("user", "Sure?")]
    (row,) = formatted(
        spark,
        make_message_rows(1, PROMPT_MESSAGES + chosen)
        + make_message_rows(2, PROMPT_MESSAGES + rejected, step=10),
        [("p", 1, 2)],
    )

    def decode(ids):
        return Tokenizer.from_buffer(read_tokenizer(BYTE_BPE_FILE)).decode(
            list(ids), skip_special_tokens=False
        )

    expected_texts = (
        render_messages(*PROMPT_MESSAGES),
        render_messages(*chosen),
        render_messages(*rejected),
    )
    assert row[:6] == ("p", 0, 2, *expected_texts)
    assert (
        tuple(map(decode, (row.prompt_ids, row.chosen_ids, row.rejected_ids)))
        == expected_texts
    )
    assert (
        decode(compress(row.chosen_ids, row.chosen_mask))
        == f"4{END}Yes {END} really{END}"
    )
    assert decode(compress(row.rejected_ids, row.rejected_mask)) == f"5{END}"
    assert (len(row.chosen_mask), row.chosen_ids.count(END_ID)) == (
        len(row.chosen_ids),
        3,
    )


def test_handles_edge_case_turns_and_pairs(spark):
    long_answer = ("assistant", generate_text(1, 30_000))
    malformed_turns = [
        (3, 0, None, None),
        (3, 0, None, None),
        (3, None, "user", "z"),
        (3, 5, "user", "b"),
        (3, 5, "user", "a"),
    ]
    turns = [
        *make_message_rows(1, PROMPT_MESSAGES),
        *make_message_rows(2, [*PROMPT_MESSAGES, long_answer]),
        *malformed_turns,
        (None, 0, "user", "lost"),
    ]
    turns += make_message_rows(4, [("user", "Be brief.")])
    pairs = [
        ("same", 1, 1),
        ("longer", 2, 1),
        ("untidy", 3, 99),
        ("role", 4, 1),
        (None, None, None),
        ("same", 1, 1),
    ]

    rows = formatted(spark, turns, pairs)

    assert len(rows) == len(pairs)
    assert {row.pair_id: row[2:6] for row in rows} == {
        "same": (2, render_messages(*PROMPT_MESSAGES), "", ""),
        "longer": (
            2,
            render_messages(*PROMPT_MESSAGES),
            render_messages(long_answer),
            "",
        ),
        "untidy": (
            0,
            "",
            render_messages(
                ("unknown", ""), ("user", "a"), ("user", "b"), ("user", "z")
            ),
            "",
        ),
        "role": (
            0,
            "",
            render_messages(("user", "Be brief.")),
            render_messages(*PROMPT_MESSAGES),
        ),
        None: (0, "", "", ""),
    }


def test_splits_long_pair_into_multiple_parts(spark):
    chosen = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(95)]
    rejected = [*chosen[:41], ("assistant", "no"), *chosen[42:70]]
    parts = sorted(
        formatted(
            spark,
            make_message_rows(1, chosen) + make_message_rows(2, rejected),
            [("p", 1, 2)],
            turns_per_row=30,
        )
    )
    assert [(row.part, row.n_prompt_turns) for row in parts] == [
        (0, 41),
        (1, 41),
        (2, 41),
        (3, 41),
    ]
    concatenated = [
        "".join(row[name] for row in parts) for name in ("prompt", "chosen", "rejected")
    ]
    assert concatenated == [
        render_messages(*chosen[:41]),
        render_messages(*chosen[41:]),
        render_messages(*rejected[41:]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, [], []) == []
