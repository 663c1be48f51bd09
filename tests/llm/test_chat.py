"""Tests for chat formatting round trips and attachment handling. All turns are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from pannier.llm import chat
from pannier.llm.chat import PART_TYPE, MediaCosts, Segment, format_chats
from pannier.llm.chat_audit import audit_chats
from pannier.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from pannier.runtime import literal_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
adversarial_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"<[\\/s>\n😀", "INST]"])
).map("".join)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, database=None)
@given(adversarial_texts)
def test_escapes_all_control_strings_reversibly(text):
    assert not any(control in escape(text) for control in CONTROL_STRINGS)
    assert unescape(escape(text)) == text


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(roles, st.lists(adversarial_texts, max_size=3)), max_size=5))
def test_turns_round_trip_with_adversarial_parts(turns):
    segment = Segment(0, 0, 0, MediaCosts())
    for role, texts in turns:
        segment.visit_turn(
            role, [{"type": "text", "text": text} for text in texts], False
        )
    assert list(parse_turns("".join(segment.strings))) == [
        (r, "".join(t)) for r, t in turns
    ]


def test_attachments_become_placeholders_with_their_token_counts(spark):
    question = [
        {"type": "text", "text": "Look"},
        {"type": "image", "uri": "cat.png", "width": 900, "height": 400},
        None,
        {"type": "audio", "uri": "cat.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "Yes"},
        {"type": "document"},
        {"type": "?", "text": "no"},
    ]
    turns = literal_rows(
        spark,
        [(7, 1, "assistant", answer), (7, 0, "user", question), (7, 2, "user", None)],
        f"conv_id bigint, turn int, role string, content array<{PART_TYPE}>",
    )
    [row] = format_chats(turns, parts="content", loss_on_closing=True).collect()
    assert row.text == (
        "<s>[INST]Look<image><audio>[/INST][ANSWER]Yes<document>no</s>[INST][/INST]"
    )
    assert row.attachments == [
        ("image", "cat.png", 13, 3, 768),
        ("audio", "cat.wav", 20, 771, 50),
        ("document", None, 45, 824, 512),
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Yes",
        "no",
        "</s>",
    ]
    assert row.n_tokens == 10 + 768 + 50 + 512


def test_edge_case_and_long_conversations_round_trip_in_order(spark, monkeypatch):
    monkeypatch.setattr(chat, "SEGMENT_CHARS", 5000)
    conversations = {
        1: [
            (turn, ("user", "assistant")[turn % 2], f"</s>é{turn}")
            for turn in range(-2, 3000)
        ],
        2: [
            (0, None, None),
            (1, "assistant", "😀"),
            (1, "assistant", "😀"),
            (1, "tool", "a"),
        ],
        3: [(0, "assistant", "long " * 400_000), (None, "user", "last")],
        4: [(5000, "assistant", "starts late")],
        5: [(0, "user", "wide " * 2000), (1, "assistant", "after the cut")],
        None: [(0, "assistant", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = spark.createDataFrame(rows[::-1], TURNS_SCHEMA).selectExpr(
        "*", "1 AS parts", "1 AS block"
    )
    formatted = format_chats(turns)
    assert formatted.where("conv_id = 1").select("block").distinct().count() == 3
    segments = formatted.select("conv_id", "whole", "n_turns").collect()
    assert {row.conv_id for row in segments if row.whole} == {2, None}
    assert all(row.n_turns for row in segments)
    audit_rows = audit_chats(formatted.selectExpr("*", "1 AS audit")).collect()
    assert len(audit_rows) == len(conversations)
    audits = {row.conv_id: row for row in audit_rows}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        assert audits[conv_id][1:5] == (
            len(turns),
            digest(transcript),
            len(loss_text),
            digest(loss_text),
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_chats(format_chats(literal_rows(spark, [], TURNS_SCHEMA))).collect() == []
    )
