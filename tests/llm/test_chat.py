"""Tests for chat formatting. All chat turns are synthetic."""

import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from gradehouse.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    format_conversations,
    build_text_messages,
    extract_loss_masked_text,
)
from gradehouse.llm.queries import chat_digests

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PART_SCHEMA = ", ".join(map(" ".join, PART_FIELDS.items()))
MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>"
)


def parse_formatted_chat(formatted_df, template=ChatTemplate()):
    text = col("formatted")
    return formatted_df.withColumns(
        {
            "turns": template.turns(text),
            "trained": extract_loss_masked_text(text, col("loss_mask"), template),
        }
    )


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 900, "height": 448},
        {"type": "text", "text": "And this?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "image"},
        {"type": "text", "text": "😀"},
    ]
    rows = [(1, 1, "assistant", answer), (1, 0, "user", question)]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA)

    (row,) = parse_formatted_chat(format_conversations(messages_df)).collect()

    assert row.formatted == (
        "<s>user<|content|><|image_1|>And this?<|audio_2|></s>"
        "<s>assistant<|content|>See <|document_3|><|image_4|>😀</s>"
    )
    assert [attachment[1:] for attachment in row.attachments] == [
        (1, "image", "cat.png", 768),
        (2, "audio", "purr.wav", 50),
        (3, "document", "cats.pdf", 768),
        (4, "image", None, 256),
    ]
    assert all(
        row.formatted.startswith(f"<|{part.kind}_", part.start)
        for part in row.attachments
    )
    assert row.n_tokens == 768 + 50 + 768 + 256 + 5 + 2 * 4
    assert row.trained == "See 😀"


def test_adversarial_texts_and_roles_round_trip(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.controls,
        template.escape,
        "<",
        "/s>",
        "[",
        "|",
        "\n",
        "$1",
        "\\",
        "😀",
        "a",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    turns = [
        (
            rng.choice(["user", "assistant", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for _ in range(250)
    ]
    turns.append(("assistant", "long </s> " * 50_000))
    turns_df = spark.createDataFrame(
        [(1, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA
    )

    (row,) = parse_formatted_chat(
        format_conversations(build_text_messages(turns_df))
    ).collect()

    assert list(map(tuple, row.turns)) == turns
    assert row.trained == "".join(text for role, text in turns if role == "assistant")
    assert row.formatted.count("</s>") == row.formatted.count("<|") == len(turns)
    assert "[INST]" not in row.formatted and "[/INST]" not in row.formatted


def test_adjacent_parts_cannot_form_a_control_token(spark):
    parts = [{"type": "text", "text": "</"}, None, {"type": "video", "text": "s>"}]
    messages_df = spark.createDataFrame(
        [(1, 0, "user", parts), (1, 1, "user", None)], MESSAGES_SCHEMA
    )

    (row,) = parse_formatted_chat(format_conversations(messages_df)).collect()

    assert [turn.text for turn in row.turns] == ["</s>", ""]


def test_handles_nulls_ties_duplicates_and_segments(spark):
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, 1, None, None),
        (None, 2, "assistant", "c"),
        (None, None, "assistant", "d"),
    ]
    messages_df = build_text_messages(
        spark.createDataFrame(rows, TURNS_SCHEMA)
    ).withColumn("segment", lit("x"))

    segments = parse_formatted_chat(
        format_conversations(messages_df, segment_turns=4)
    ).collect()

    assert {row.segment: list(map(tuple, row.turns)) for row in segments} == {
        0: [("user", "a"), ("user", "a"), ("user", "b"), ("", "")],
        1: [("assistant", "c"), ("assistant", "d")],
    }


def test_conversations_are_segmented_by_message_count_only(spark, every_key_is_hot):
    rows = [(1, 1000, "user", "q"), (1, 2_000_000, "assistant", "a")]
    rows += [(2, turn**3, "user", str(turn)) for turn in range(-100, 150)]
    rows += [(3, None, "user", "again")] * 1000
    messages_df = build_text_messages(spark.createDataFrame(rows, TURNS_SCHEMA))

    actual = sorted(
        parse_formatted_chat(
            format_conversations(messages_df, segment_turns=100)
        ).collect()
    )

    unsegmented, *segments = ([turn.text for turn in row.turns] for row in actual)
    assert unsegmented == ["q", "a"]
    assert segments[:3] == [
        list(map(str, range(start, min(start + 100, 150)))) for start in (-100, 0, 100)
    ]
    assert sum(map(len, segments[3:])) == 1000 and max(map(len, segments[3:])) < 200


def test_digests_match_python_reference(spark):
    rng = random.Random(2)
    texts = [None, "", "\ufeffa", "</s>[INST] ok [/INST]", "😀é\n" * 60]
    rows = [
        (conv_id, turn, rng.choice(["user", "assistant"]), rng.choice(texts))
        for conv_id, n_turns in enumerate([1, 2, 30, 9000])
        for turn in range(n_turns)
    ]

    def compute_expected_digests(conv_id):
        turns = [
            (role, text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        return conv_id, len(turns), transcript_hash, len(assistant_text), assistant_hash

    actual = chat_digests(spark.createDataFrame(rows[::-1], TURNS_SCHEMA)).collect()

    assert sorted(row[:5] for row in actual) == list(
        map(compute_expected_digests, range(4))
    )


def test_empty_table(spark):
    assert (
        format_conversations(spark.createDataFrame([], MESSAGES_SCHEMA)).collect() == []
    )
