"""Tests for chat formatting. All conversations are synthetic, including those that imitate template markers."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from callplan.llm.chat import (
    ChatTemplate,
    audit_conversations,
    format_conversations,
    text_parts,
)
from tests.llm.corpora import sort_rows, with_conflicting_columns
from tests.support import rows

PARTS_SCHEMA = "array<struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>>"


def make_text_turns_df(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )
    return with_conflicting_columns(df.withColumn("parts", text_parts("text")))


def compute_expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        yield conv_id, len(messages), sha256(full_text.encode()).hexdigest(), len(
            loss_text
        ), sha256(loss_text.encode()).hexdigest()


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|start|>", "<|say|>", "<|end|>", ("$(", "[x]"))],
)
def test_arbitrary_text_and_roles_round_trip(spark, any_limits, template):
    rng = random.Random(0)
    fragments = [
        *"<\\/[\n😀",
        "s>",
        "<s>",
        "</s>",
        "<sep>",
        "INST]",
        "<image:1>",
        "|end|>",
        "$(",
        "$1",
    ]

    def generate_random_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(9)))
        )

    turns = [
        (
            rng.choice([0, None, rng.randrange(60)]),
            rng.choice([None, *range(9)]),
            role,
            generate_random_text(),
        )
        for _ in range(150)
        for role in ("user", "assistant", generate_random_text())
    ]
    turns += [*turns[:20], (70, 0, "assistant", "long <" + "\\" * 100_000 + "/s>")]
    segments = format_conversations(
        make_text_turns_df(spark, turns), template, segment_chars=300
    )
    assert segments.where("conv_id = 0").count() > 5
    assert rows(
        audit_conversations(segments, template).drop("formatted_chars")
    ) == sort_rows(compute_expected_digests(turns))


def test_attachments_render_as_numbered_placeholders(spark):
    def make_text_part(content):
        return {"type": "text", "text": content}

    user_parts = [
        make_text_part("a<b </"),
        make_text_part("s>"),
        {"type": "image", "uri": "i.png", "width": 56, "height": 29},
        None,
    ]
    assistant_parts = [
        make_text_part("é"),
        {"type": "audio", "uri": "a.wav", "seconds": 1.5},
        {"text": "ok"},
    ]
    turns = [
        (
            1,
            2,
            "user",
            [
                {"type": "document", "uri": "d.pdf", "pages": 2},
                {"type": "video"},
                {"type": "image"},
            ],
        ),
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 3, "assistant", None),
    ]
    df = spark.createDataFrame(
        turns, f"conv_id long, turn int, role string, parts {PARTS_SCHEMA}"
    )
    row = format_conversations(df).first()
    assert row.formatted == (
        "<s>user<sep>a<b <\\/s><image:1></s><s>assistant<sep>é<audio:2>ok</s>"
        "<s>user<sep><document:3><attachment:4><image:5></s><s>assistant<sep></s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["é", "ok"]
    assert [
        (*attachment[:4], row.formatted[attachment.start :][:3])
        for attachment in row.attachments
    ] == [
        (1, "image", "i.png", 4, "<im"),
        (2, "audio", "a.wav", 38, "<au"),
        (3, "document", "d.pdf", 1024, "<do"),
        (4, "video", None, 256, "<at"),
        (5, "image", None, 256, "<im"),
    ]
    assert row.attachment_tokens == 1578


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet").withColumn(
        "parts", text_parts("text")
    )
    plan = (
        audit_conversations(format_conversations(turns))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(
        format_conversations(make_text_turns_df(spark, []))
    ).isEmpty()


def test_template_rejects_unescapable_markers():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end="<<end>")
