"""Tests for chat event replay and rendering. All conversations are synthetic."""

import re
from hashlib import sha256
from itertools import product

from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_id
from tunetally.llm import chat

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)


def create_events(spark, events):
    conflicting_cols = {
        name: lit("clash") for name in ("part", "order", "in_effect", "deleted", "head")
    }
    return spark.createDataFrame(events[::-1], EVENT_SCHEMA).withColumns(
        conflicting_cols
    )


def test_replays_events_in_sequence_order(spark):
    events = [
        (1, 1, 0, "open", "user", "Helo"),
        (1, 2, 1, "open", "assistant", None),
        (1, 3, 1, "delta", None, "What?"),
        (1, 4, 0, "edit", None, "Hello"),
        (1, 5, 1, "regenerate", None, "H"),
        (1, 6, 1, "delta", None, "i"),
        (1, 6, 1, "delta", None, "i"),
        (1, 7, 1, "delta", None, "i"),
        (1, 8, 2, "open", "user", "withdrawn"),
        (1, 9, 2, "delete", None, None),
        (1, 10, 2, "delta", None, "too late"),
        (2, 1, 0, "delta", None, "b"),
        (2, 1, 0, "delta", None, "a"),
        (2, 2, 1, "delete", "user", None),
        (2, 3, 1, "delta", None, "!"),
        (2, 3, 1, "edit", None, "back"),
        *(
            (*key, "user", "ignored")
            for key in [(None, 1, 0, "open"), (2, None, 0, "open")]
        ),
        *((*key, "user", "ignored") for key in [(2, 9, None, "open"), (2, 9, 0, None)]),
        (2, 9, 0, "typing", "user", "ignored"),
    ]
    assert sorted(
        chat.replay_events(create_events(spark, events)).drop("part").collect()
    ) == [
        (1, 0, "user", "Hello"),
        (1, 1, "assistant", "Hii"),
        (2, 0, "", "ab"),
        (2, 1, "user", "back!"),
    ]


def test_renders_chat_template_and_loss_mask(spark):
    events = [
        (1, 1, 0, "open", "user", "😀<|im_end|>"),
        (1, 2, 1, "open", "assistant", "a\\b"),
    ]
    (row,) = chat.render_conversations(
        chat.replay_events(create_events(spark, events))
    ).collect()
    assert row.formatted == (
        "<|im_start|>user\n😀<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\\\b<|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["a\\\\b"]


def test_arbitrary_text_and_roles_round_trip_across_parts(spark):
    fragments = [
        "",
        "\\",
        "<",
        "|",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "😀",
        "$0\r",
    ]
    texts = [*map("".join, product(fragments, repeat=3)), "x\\<|" * 100_000]
    turns = [
        (text if i % 3 == 0 else "assistant", text) for i, text in enumerate(texts)
    ]
    events = [(1, i, i, "open", *turn) for i, turn in enumerate(turns)]
    rendered_df = chat.render_conversations(
        chat.replay_events(create_events(spark, events), turns_per_part=50)
    )
    parts = (
        rendered_df.orderBy("part")
        .select("formatted", chat.parse_turns("formatted"))
        .collect()
    )
    assert (
        len(parts) == 15 and [turn for _, parsed in parts for turn in parsed] == turns
    )

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert collect_by_id(chat.conversation_digests(rendered_df), "conv_id")[1] == (
        1,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(assistant_text),
        sha256(assistant_text.encode()).hexdigest(),
        sum(len(formatted) for formatted, _ in parts),
    )


def test_parts_are_parsed_before_shuffle_by_conversation(spark, capsys):
    events = [(1, turn, turn, "open", "assistant", "text") for turn in range(8)]
    rendered_df = chat.render_conversations(
        chat.replay_events(create_events(spark, events), turns_per_part=2)
    )
    chat.conversation_digests(rendered_df).explain()
    plan = capsys.readouterr().out
    post_shuffle, pre_shuffle = re.split(
        r"Exchange hashpartitioning\(conv_id#\d+L, \d+\)", plan
    )
    for expr_name in ("regexp_extract_all", "regexp_replace", "loss_mask"):
        assert expr_name in pre_shuffle and expr_name not in post_shuffle


def test_empty_event_log_returns_no_rows(spark):
    assert (
        chat.conversation_digests(
            chat.render_conversations(chat.replay_events(create_events(spark, [])))
        ).count()
        == 0
    )
