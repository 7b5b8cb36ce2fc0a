"""Repairs of conversations against a search of all edits; the turns are made up for the tests."""

import hashlib
import itertools
from functools import cache

import pytest

from rivulet.llm.queries import repaired_conversations
from rivulet.llm.turn_repair import cheapest_edits, repair

TURNS = "conv_id long, turn long, role string, text string, cost string"


def all_edits(turns):
    """Least (cost, edits) over every way to edit ``turns`` into an optional s and pairs ua."""
    @cache
    def best(i, last, added):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        for role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]:
            if role != "s" and added < 3:
                found.append((2, "I", best(i, role, added + 1)))
            if i < len(turns) and turns[i] != "-":
                cut = int(turns[i].isupper())
                if turns[i].lower() == role:
                    found.append((cut, "K", best(i + 1, role, 0)))
                elif role != "s":
                    found.append((cut + 2, "R", best(i + 1, role, 0)))
        if i < len(turns):
            found.append((3, "D", best(i + 1, last, 0)))
        return min((f[0] + f[2][0], f[1] + f[2][1]) if len(f) == 3 else f for f in found or [(float("inf"), "")])
    return best(0, "", 0)


@pytest.mark.parametrize("length", range(6))
def test_edits_are_the_cheapest_and_first_in_order(length):
    for turns in itertools.product("suaxUA-", repeat=length):
        assert cheapest_edits("".join(turns)) == all_edits("".join(turns))


def test_a_very_long_conversation():
    cost, edits = cheapest_edits("s" + "uauu-A" * 50_000)
    assert cost == 6 * 50_000 and len(edits) >= 300_001


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"),
        (2, 0, "user", "One?", None), (2, 0, "user", "One?", None), (2, 4, "assistant", " \t", None), (2, 5, "user", "Two", None),
        (3, None, None, None, None), (4, None, "user", "Why?", None), (None, 1, "user", "No id.", None),
    ]
    report, left = repair(spark.createDataFrame(rows, TURNS))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 9, "KDDR"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "KI")}
    turns = sorted((r.conv_id, r.place, r.role, r.text) for r in left.collect())
    assert turns == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (2, 0, "user", "One?"),
                     (2, 3, "assistant", "Two"), (4, 0, "user", "Why?"), (4, 1, "assistant", "")]
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for i, _, r, t in turns if i == c).encode()).hexdigest() for c in (1, 2, 3, 4)}


def test_no_conversations(spark):
    report, left = repair(spark.createDataFrame([], TURNS))
    assert report.count() == 0 and left.count() == 0
