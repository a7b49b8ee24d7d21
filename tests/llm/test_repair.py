"""Repair of conversations against a search through all edits. All chat turns here are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm.repair import Turn, edits_of, repair_report, repair_turns


def every_repair(turns, least=None):
    """Cost, letters and turns of the best repair, by trying all edits up to the cost of deleting everything."""
    best = (4 * len(turns), "D" * len(turns), [])
    stack = [(0, "", [], 0)]
    while stack:
        cost, letters, out, at = stack.pop()
        if (cost, letters) > best[:2]:
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            best = min(best, (cost, letters, out))
        if not re.match("(s?(ua)*u?)$", "".join(role[:1] or "-" for role, _ in out)):
            continue
        for role in ("user", "assistant"):
            stack.append((cost + 3, letters + "I", [*out, (role, "")], at))
        if at < len(turns):
            _, role, text, fault = turns[at]
            stack.append((cost + 4, letters + "D", out, at + 1))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                stack.append((cost + more, letters + "K", [*out, (role, text)], at + 1))
                for other in ("user", "assistant"):
                    stack.append((cost + 3 + more, letters + "R", [*out, (other, text)], at + 1))
    return best


def random_turns(rng, size):
    seen, turns = set(), []
    for n in range(size):
        role, text = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["Yes.", "No!", "And then", " ", "Why?", f"Turn {n}."])
        turns.append(Turn.judged(n, role, text, (role, text) in seen))
        seen.add((role, text))
    return turns


@pytest.mark.parametrize("segment", [1, 2, 3, 100])
def test_cheapest_edits(segment):
    """Least cost and first in the alphabet, however the conversation is cut into segments."""
    rng = random.Random(segment)
    for size in [0, 1, 2, 3, 4, 5, 6] * 12:
        turns = random_turns(rng, size)
        edits = list(edits_of(iter(turns), segment))
        cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[e.edit] + 3 * (e.fault == "truncated" and e.edit != "D") for e in edits)
        found = cost, "".join(e.edit for e in edits), [(e.role, e.text) for e in edits if e.edit != "D"]
        assert found == every_repair(turns), turns


def test_long_conversation_in_segments():
    turns = random_turns(random.Random(5), 700)
    assert list(edits_of(iter(turns), 1_000)) == list(edits_of(iter(turns), 16))


def test_report_on_tables(spark):
    """Nulls, repeated rows, missing turn numbers, clashing columns and an empty table."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."), (1, 4, "user", "Bye."),
            (2, None, None, None), (3, None, "assistant", "Fine"), (3, 7, "user", "So?"), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found.")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, audit int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(df).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 0, 1, 7, "KKDKI", sha("user:Hi.\nassistant:Hello.\nuser:Bye.\nassistant:")),
        2: (0, 1, 0, 0, 0, 4, "D", sha("")),
        3: (0, 0, 0, 1, 0, 7, "DKI", sha("user:So?\nassistant:")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Lost.\nassistant:Found.")),
    }
    turns = [tuple(r)[1:] for r in repair_turns(df).where("conv_id = 1").orderBy("place").collect()]
    assert turns[2:] == [(2, "D", 1, "duplicate", "assistant", "assistant", "Hello."), (3, "K", 4, None, "user", "user", "Bye."),
                         (4, "I", None, None, None, "assistant", "")]
    assert repair_report(df.limit(0)).collect() == [] == repair_turns(df.limit(0)).collect()


def test_sample_table(spark, sample_dir):
    """Every conversation of the sample comes out in the right form."""
    turns = repair_turns(spark.read.parquet(f"{sample_dir}/conversations.parquet")).orderBy("conv_id", "place").collect()
    for _, own in itertools.groupby(turns, lambda r: r.conv_id):
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in own if r.edit != "D"))
