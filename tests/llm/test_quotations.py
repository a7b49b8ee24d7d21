"""Conversations rebuilt from quotations."""

from __future__ import annotations

from tidemark.llm.quotations import link_conversations

# The messages below are made up for the test.
MAIL = [
    ("a", 1, "Shall we meet on Monday?\nOr on Tuesday?"),
    ("b", 2, "Monday is fine.\n\nOn Sunday Ann wrote:\n> Shall we  meet on monday?"),
    ("c", 3, "See you.\n> Monday is fine.\n> > Shall we meet on Monday?\n>> Or on Tuesday?"),
    ("d", 4, "> a line that nobody wrote\n> > Monday is fine.\nMe too"),
    ("e", 5, "Unrelated > not a quotation"),
    ("f", 6, None), ("g", 7, ""), (None, 8, "> See you."), ("h", 9, "> See you."), ("h", 9, "> See you."),
    ("i", 10, "x\n" * 50_000 + "> Unrelated > not a quotation"),
    ("j", 0, "> See you."),
]


def test_replies_and_order(spark):
    df = spark.createDataFrame([(*m, "old", "kept") for m in MAIL], "message_id string, sent int, text string, Depth string, `a.b` string")
    out = link_conversations(df).collect()
    assert {r["a.b"] for r in out} == {"kept"}
    assert len(out) == len(MAIL)
    got = {r.message_id: (r.reply_to, r.conversation_id, r.depth) for r in out}
    assert got == {
        "a": (None, "a", 0), "b": ("a", "a", 1), "c": ("b", "a", 2), "d": ("b", "a", 2), "e": (None, "e", 0),
        "f": (None, "f", 0), "g": (None, "g", 0), None: (None, None, 0), "h": ("c", "a", 3), "i": ("e", "e", 1), "j": (None, "j", 0)}
    texts = {r.message_id: r.text for r in out}
    assert (texts["b"], texts["c"], texts["d"], texts["f"], texts["h"]) == ("Monday is fine.", "See you.", "Me too", None, "")
    assert texts["e"] == MAIL[4][2]
    assert link_conversations(df.where("false")).collect() == []


def test_long_threads(spark):
    rows = [(f"m{i:03}", i, f"answer {i}\n> answer {i - 1}") for i in range(40)]
    out = link_conversations(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in out} == {f"m{i:03}": ("m000", i) for i in range(40)}


def test_lines_that_many_write(spark):
    # Made up for the test: every message ends in one long footer, and one answer is the same everywhere.
    footer = "This message is meant for its addressee alone; others delete it."
    quote = lambda text, mark: "".join(f"\n{mark} {line}" for line in text.split("\n"))
    rows, want = [], {}
    for c in range(6):
        turns = [f"{t}\n{footer}" for t in (f"ask {c}", "Yes.", f"so {c}", f"end {c}")]
        for i, text in enumerate(turns):
            quotes = "".join(quote(turns[i - k], "> " * k) for k in (1, 2) if i >= k)
            rows.append((f"{c}-{i}", i, text + quotes))
            want[f"{c}-{i}"] = f"{c}-{i - 1}" if i else None
    # A part of a message is found by the line that is its own, also when someone writes that line later.
    rows += [("part", 9, f"Why?\n> {footer}\n> so 3"), ("later", 10, "so 3"), ("footer", 11, f"> {footer}")]
    want |= {"part": "3-2", "later": None, "footer": None}
    out = link_conversations(spark.createDataFrame(rows, "message_id string, sent int, text string")).collect()
    assert {r.message_id: r.reply_to for r in out} == want
