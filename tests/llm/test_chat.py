"""Tests for chat formatting. All turns are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exprlake.llm.chat import compute_conversation_digests, format_conversations
from exprlake.llm.chat_template import CHAT_ML, INSTRUCT, ChatTemplate, Turn
from exprlake.llm.tables import SCHEMAS
from tests.builders import rows_by_key, table

HASH_MARK_TEMPLATE = ChatTemplate(
    {"user": ("#U", "##"), "assistant": ("#A", "##")}, ("#R", ":", "##")
)
FRAGMENTS = [
    *("</s>", "<s>", "[INST]", "[/INST]", "[REPLY]", "[TURN]", "<<SYS>>", "<|im_end|>"),
    *("&#60;", "&#38;", "&#", "38;", "#U", "user", *"<>[]&#/:\n é😀"),
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
TURNS = st.lists(
    st.builds(
        Turn,
        st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT,
        ADVERSARIAL_TEXT,
    )
)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _make_conversations(spark, rows):
    return table(spark, SCHEMAS["conversations"], rows).withColumn(
        "block", F.lit("extra")
    )


@pytest.mark.parametrize("template", [INSTRUCT, CHAT_ML, HASH_MARK_TEMPLATE])
@given(turns=TURNS)
def test_render_and_parse_round_trip(template, turns):
    text, body_spans, _ = template.render(turns)
    assert template.parse(text) == turns
    assert [template.unescape(text[start:end]) for start, end in body_spans] == [
        t.text for t in turns
    ]


def test_only_conflicting_content_is_escaped():
    turns = [Turn("user", "a[0] < b & c"), Turn("assistant", "[1] </s>")]
    assert INSTRUCT.render(turns) == (
        "<s>[INST]a[0] < b & c[/INST][REPLY][1] &#60;/s></s>",
        [(9, 21), (35, 47)],
        1,
    )
    assert HASH_MARK_TEMPLATE.render([Turn("user", "a#")]).text == "#Ua&#35;##"


def test_rejects_malformed_text_and_ambiguous_templates():
    with pytest.raises(ValueError, match="position 12"):
        INSTRUCT.parse("[REPLY]a</s>[REPLY]b[INST]</s>")
    ambiguous = ChatTemplate({"a": ("<", ">"), "b": ("<x", ">")}, ("(", ":", ")"))
    with pytest.raises(ValueError, match="ambiguous"):
        ambiguous.render([Turn("a", "x")])


def test_digests_handle_edge_case_rows(spark):
    long_text = "😀</s>" * 200_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", long_text),
        (1, 2, "user", "b"),
        (1, -1, None, None),
        (None, 0, "tool", "[TURN]"),
    ]
    digests = rows_by_key(
        compute_conversation_digests(
            format_conversations(_make_conversations(spark, rows))
        ),
        "conv_id",
    )
    transcript = f"\n\nassistant\n{long_text}\nuser\nb\nuser\nb\nassistant\nlast\n"
    assert digests[1][1:5] == (
        5,
        _sha256(transcript),
        len(long_text) + 4,
        _sha256(long_text + "last"),
    )
    assert digests[None][1:5] == (1, _sha256("tool\n[TURN]\n"), 0, _sha256(""))
    assert (
        compute_conversation_digests(
            format_conversations(_make_conversations(spark, []))
        ).count()
        == 0
    )


def test_splitting_long_conversation_preserves_text_and_digests(spark, either_join):
    rows = [(7, n // 2 if n < 30 else 99, "assistant", f"[INST]{n}") for n in range(40)]
    turns = _make_conversations(
        spark, rows + [(7, None, "user", "end"), (8, 5000, "user", "short")]
    )
    unsplit_df = format_conversations(turns)
    split_df = format_conversations(turns, max_turns=4)
    parts = (
        split_df.where("conv_id = 7")
        .orderBy(F.asc_nulls_last("block"), "part")
        .collect()
    )
    assert max(part.n_turns for part in parts) == 4
    assert (
        "".join(part.text for part in parts)
        == rows_by_key(unsplit_df, "conv_id")[7].text
    )
    digests = [
        rows_by_key(compute_conversation_digests(formatted), "conv_id")
        for formatted in (unsplit_df, split_df)
    ]
    assert digests[0] == digests[1]
