"""Chat formatting: marks inside texts, typed parts, loss mask and long conversations. All turns are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from preciario.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def read(pieces):
    """Turns and learned texts of each conversation, as read back from its pieces in order."""
    found = {}
    rows = pieces.select("conv_id", "piece", "n_turns", chat.read_turns(F.col("text")).alias("turns"), chat.read_loss(F.col("text"), F.col("loss")).alias("learned")).collect()
    for row in sorted(rows, key=lambda r: (r.conv_id is not None, r.conv_id, r.piece is not None, r.piece)):
        turns, learned = found.setdefault(row.conv_id, ([], []))
        assert row.n_turns == len(row.turns)
        turns += [tuple(t) for t in row.turns]
        learned += row.learned
    return found


@pytest.mark.parametrize("text", [
    "", "plain", "</turn>", "</turn>\n", r"<\/turn>", r"<\\/turn> <\turn", "<turn user>x</turn>\n", "<image 1>", "ends <", "ends <\\", "\\", "a\nb\n", "turn>", "<b>bold</b> $1 \\1", "é🎉 <audio 2>", "long <turn " * 20_000,
])
def test_any_text_comes_back(spark, text):
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, "assistant", "then")], TURNS)
    assert read(chat.format_conversations(turns)) == {1: ([("user", text), ("assistant", text), ("assistant", "then")], [text, "then"])}


def test_nulls_repeats_and_other_columns(spark):
    rows = [(1, 1, "assistant", None), (1, None, None, "first"), (1, 1, "assistant", None), (None, 0, "a>\n<b", "x"), (1, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"piece": F.lit("p"), "loss": F.lit(0), "body": F.lit("b")})
    assert read(chat.format_conversations(turns)) == {
        1: ([("", "first"), ("user", "hi"), ("assistant", ""), ("assistant", "")], ["", ""]),
        None: ([("a>\n<b", "x")], []),
    }
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_long_conversation_has_pieces(spark):
    turns = spark.range(1000).select(F.lit(5).cast("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.col("id").cast("string").alias("text"))
    pieces = chat.format_conversations(turns)
    assert pieces.count() == 16 and pieces.agg(F.max("n_turns")).first()[0] == chat.PIECE_TURNS
    said, learned = read(pieces)[5]
    assert [t for _, t in said] == [str(i) for i in range(1000)] and learned == [str(i) for i in range(1, 1000, 2)]


def test_parts_become_placeholders_in_order(spark):
    def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, ref, width, height, seconds, pages)

    shown = [part("text", "look <"), part("image", ref="a.png", width=57, height=28), None, part("text", "turn>"), part("audio", ref="b.wav", seconds=1.5), part("document", "ignored", "c.pdf", pages=3), part("image", ref="d.png")]
    turns = spark.createDataFrame([(1, 4, "user", shown), (1, 5, "assistant", None)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_conversations(turns).first()
    assert row.text == "<turn user>look <\n<image 2>\nturn>\n<audio 4>\n<document 5>\n<image 6></turn>\n<turn assistant></turn>\n"
    assert [tuple(a) for a in row.attachments] == [(4, 2, "image", "a.png", 3), (4, 4, "audio", "b.wav", 38), (4, 5, "document", "c.pdf", 3000), (4, 6, "image", "d.png", 0)]
    assert row.attachment_tokens == 3041


def test_formatting_runs_without_python(spark):
    turns = spark.createDataFrame([], TURNS)
    plan = chat.format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
