"""Formatted conversations read back exactly, with attachments in place."""

from pyspark.sql import functions as F

from gridhouse.llm.chat_format import PART, conversation_digests, escape, format_conversations, formatted_text, loss_text, parse_turns, text_part, unescape

# Made-up texts full of control strings of chat templates.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|>", r"<\\|turn|><", "<<|<|", r"a\b [x] <b> \\", "[[INST]", r"[\INST]", "<s>\n", "", "é<|", "\\"]


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rows = spark.createDataFrame([(t,) for t in TRICKY], "t string").select("t", escape(F.col("t")).alias("e"))
    for text, escaped, back in rows.withColumn("back", unescape(F.col("e"))).collect():
        assert back == text
        assert not any(c in escaped for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
    assert {r["t"] for r in rows.where("t = e").collect()} == {r"a\b [x] <b> \\", "", "\\"}


def test_turns_and_loss_read_back(spark):
    turns = [(i % 3, t, role, TRICKY[(t + i) % len(TRICKY)]) for i in range(9) for t, role in enumerate(["system", "user", "assistant", "<|text|>"])]
    turns += [(5, None, None, None), (5, 1, "assistant", "b"), (5, 0, "assistant", "a<|"), (5, 1, "assistant", "b")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"), F.lit(1).alias("messages")))
    got = formatted.select("conv_id", parse_turns(formatted_text(F.col("segments"))), loss_text(F.col("segments"))).collect()
    for conv_id, read, loss in got:
        own = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in turns if c == conv_id)
        assert [tuple(m) for m in read] == [(r, x) for _, _, r, x in own]
        assert loss == "".join(x for _, _, r, x in own if r == "assistant")
    assert len(got) == 4


def test_attachments_match_their_placeholders(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 256.0), ("text", "<|image|> and", None, None), ("audio", None, "b.wav", 1.5), ("document", None, "c.pdf", 2.0), (None, "x", "d", 9.0), None]
    table = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn long, role string, parts array<{PART}>")
    row = format_conversations(table).select(formatted_text(F.col("segments")).alias("text"), "attachments").first()
    assert row["text"] == r"<|turn|>user<|text|>see <|image|><\|image|> and<|audio|><|document|><|unknown|><|end|><|turn|>assistant<|text|><|end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 256), ("audio", "b.wav", 38), ("document", "c.pdf", 1600), (None, "d", 0)]


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, parts array<{PART}>"))).count() == 0
