"""Conversations brought into the shape of a dialogue with the cheapest edits.

A sound conversation is empty or has an optional system turn, then turns of
user and assistant by turns, ending with the assistant.  Every turn is kept
(free), given the role that is due (2) or deleted (3), and an empty turn can be
inserted anywhere (2).  Blank turns and repeats must go; a truncated turn that
stays costs 1 more.

The cheapest edits are a shortest path over nodes *(turns read, role written
last)*.  They are found by an auction: nodes carry prices, and a path is
extended along an arc that its price pays for exactly, or the price of its end
is raised and the path contracted.  Origins are taken from the last turn back to
the first, so a path is done once it meets a node whose price is final.  All
prices end as exact distances, hence every arc that is paid for exactly leads to
an end of least cost, and the first such letter at each node spells the least of
all cheapest edits in alphabetical order.

A turn is reduced to one letter before the turns of a conversation meet, so a
task holds as many bytes of a conversation as its list of edits has.  Texts are
looked up for the turns that stay, by keys that spread a long conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved

KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
SPACES = " \t\n\x0b\x0c\r"

#: What has been written so far: nothing, then the role written last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after writing a role, for the roles that may follow each state.
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The role that an inserted or changed turn gets after each state.
DUE = "uuau"
ROLES = {"u": "user", "a": "assistant"}
#: Distances from each state once all turns are read; only an empty or a finished dialogue may end there.
END = (0, float("inf"), float("inf"), 0)


def _arcs(state: int, turn: str) -> list[tuple[str, int, int, bool]]:
    """Edits open at a node: letter, cost, next state and whether the turn is used up.  ``turn`` is a letter as in :func:`_letter`."""
    due = FOLLOWS[state, DUE[state]]
    arcs = [("I", INSERT, due, False)]
    if not turn:
        return [("", 0, state, True), *arcs]
    arcs.append(("D", DELETE, state, True))
    if turn != "-":
        role, cut = turn.lower(), CUT * turn.isupper()
        if (state, role) in FOLLOWS:
            arcs.append(("K", KEEP + cut, FOLLOWS[state, role], True))
        if role != DUE[state]:
            arcs.append(("R", REROLE + cut, due, True))
    return sorted(arcs)


@lru_cache(maxsize=100_000)
def _auction(turn: str, ahead: tuple) -> tuple[float, tuple, tuple]:
    """Prices of the four nodes before ``turn`` from the final prices ``ahead`` of those after it.

    Returns the smallest price, the prices less that, and for each node the
    edits up to the turn's use and the state they lead to.
    """
    arcs = [_arcs(state, turn) for state in range(4)]
    price, final = [0] * 4, [False] * 4

    def paid(arc):
        return arc[1] + (ahead if arc[3] else price)[arc[2]]

    for origin in range(4):
        path = [origin]
        while not final[origin]:
            node = path[-1]
            best = min(arcs[node], key=paid)
            if price[node] < paid(best):
                price[node] = paid(best)
                if len(path) > 1:
                    path.pop()
            elif best[3] or final[best[2]]:
                for node in path:
                    final[node] = True
            else:
                path.append(best[2])
    steps = []
    for state in range(4):
        edits, used = "", False
        while not used:
            letter, _, after, used = next(a for a in arcs[state] if paid(a) == price[state])
            edits, state = edits + letter, after
        steps.append((edits, state))
    low = min(price)
    return low, tuple(p - low for p in price), tuple(steps)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Least cost and edits of a conversation given as one letter a turn: role initial ``s``, ``u`` or ``a`` (else ``x``),
    upper case if truncated; ``-`` for a turn that must go."""
    total, prices, taken = 0, END, []
    for turn in ["", *reversed(turns)]:
        low, prices, steps = _auction(turn, prices)
        total += low
        taken.append(steps)
    state, edits = NOTHING, []
    for steps in reversed(taken):
        letters, state = steps[state]
        edits.append(letters)
    return int(total + prices[NOTHING]), "".join(edits)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs, edits and the turns they leave: place of the edit, place of the turn it keeps and the role it sets."""
    for batch in batches:
        costs, audits, left = [], [], []
        for turns in batch.column(1).to_pylist():
            cost, audit = cheapest_edits(turns)
            state, used, kept = NOTHING, 0, []
            for place, edit in enumerate(audit):
                role = turns[used].lower() if edit == "K" else DUE[state]
                if edit != "D":
                    state = FOLLOWS[state, role]
                    kept.append({"place": place, "pos": None if edit == "I" else used, "new_role": None if edit == "K" else ROLES[role]})
                used += edit != "I"
            costs.append(cost)
            audits.append(audit)
            left.append(kept)
        kind = pa.list_(pa.struct([("place", pa.int32()), ("pos", pa.int32()), ("new_role", pa.string())]))
        yield pa.record_batch([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(left, kind)],
                              ["conv_id", "cost", "audit", "left"])


def _said(role: Column, text: Column) -> Column:
    """A digest that is equal for turns of equal role and text."""
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its place ``pos`` in the conversation, its first ``fault`` and whether it follows the turn before ``badly``."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    body = F.rtrim(text, F.lit(SPACES))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", _said(role, text).alias("said"), F.substring(role, 1, 1).alias("initial"), (body == "").alias("blank"),
        (~F.substring(body, -1, 1).isin(".", "!", "?")).alias("truncated"))
    order = Window.partitionBy("conv_id").orderBy("turn", "initial", "said")
    rows = rows.select("*", (F.row_number().over(order) - 1).alias("pos"), F.lag("initial").over(order).alias("before"))
    again = F.col("pos") > F.min("pos").over(Window.partitionBy("conv_id", "said"))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("truncated"), "truncated")
    badly = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    return rows.select("conv_id", "turn", "said", "initial", "pos", fault.alias("fault"), badly.alias("badly"))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the turns of the repaired ones.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored.  Turns are taken in the order of ``turn`` (null first), ties in
    a fixed order of role and text.  A null role or text counts as one space; rows
    without ``conv_id`` are left out.  The first result has a row per conversation:
    ``gaps`` (numbers missing between its turns), the counts of ``blank``,
    ``duplicate`` and ``truncated`` turns by first fault, ``illegal`` (turns whose
    role may not follow the one before), and ``cost`` and ``audit``, the least
    cost and the letters of the edits: Keep, Rerole, Delete, Insert.  The second
    has a row per turn that remains: ``conv_id``, ``place``, ``role``, ``text``.
    """
    numbered = saved(numbered_turns(turns), "numbered_turns")
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(initial)).when(F.col("fault").isNotNull(), "-").otherwise(initial)
    letters = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", letter.alias("letter")))), lambda x: x["letter"]), "")
    lines = numbered.groupBy("conv_id").agg(letters.alias("turns"))
    kind = numbered.schema["conv_id"].dataType.simpleString()
    plans = saved(lines.mapInArrow(_plans, f"conv_id {kind}, cost long, audit string, left array<struct<place int, pos int, new_role string>>"),
                  "turn_plans")
    faults = numbered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == x).alias(x) for x in ("blank", "duplicate", "truncated")), F.count_if("badly").alias("illegal"))
    report = faults.join(plans.drop("left"), "conv_id")

    edits = plans.select("conv_id", F.inline("left"))
    kept = edits.where("pos IS NOT NULL").join(numbered.select("conv_id", "pos", "turn", "said"), ["conv_id", "pos"])
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    texts = turns.select(F.col("conv_id").alias("of"), F.col("turn").alias("at"), _said(role, text).alias("words"), role.alias("role"), text.alias("text"))
    same = (F.col("conv_id") == F.col("of")) & F.col("turn").eqNullSafe(F.col("at")) & (F.col("said") == F.col("words"))
    found = kept.join(texts.dropDuplicates(["of", "at", "words"]), same).select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text")
    added = edits.where("pos IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, found.union(added)
