"""Repairing the order of roles in conversations at the least cost, and rendering them for training.

A legal conversation may open with a system turn; then user and assistant
take turns, beginning with the user.  A turn out of place is merged into the
one before, given another role, or preceded by an empty turn, whatever costs
least over the whole conversation.

The cost of a stretch of turns is a small table: from each state before it
to each state after it.  Tables of neighbouring stretches add up to one, so
a conversation of any length is repaired in blocks of bounded size.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsales.session import stored

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
#: The states that may follow each state; the last row of a conversation must leave it in one of ENDS.
NEXT = {START: [SYSTEM, USER], SYSTEM: [USER], USER: [ASSISTANT], ASSISTANT: [USER]}
ENDS = [USER, ASSISTANT]

MERGE, RELABEL, INSERT = 2, 4, 5
#: A turn whose role is missing or unknown needs a role anyway.
NAME_UNKNOWN = 1
NEVER = 1 << 40

#: Turns repaired together by one task.
BLOCK_TURNS = 4096


@lru_cache(maxsize=None)
def edits(role: int) -> dict[tuple[int, int], tuple[int, str, tuple[int, ...]]]:
    """For a turn with this role (0: unknown): the cheapest edit from each state to each state.

    An edit is its cost, its name and the roles of the empty turns before the turn.
    """
    found: dict[tuple[int, int], tuple[int, str, tuple[int, ...]]] = {}

    def offer(before: int, after: int, cost: int, name: str, empty: tuple[int, ...] = ()) -> None:
        named = 0 if role == after else RELABEL if role else NAME_UNKNOWN
        label = name if role == after else f"{name}+relabel" if name else "relabel"
        best = (cost + named, label or "keep", empty)
        found[before, after] = min(found.get((before, after), best), best)

    for before in NEXT:
        if before != START:
            offer(before, before, MERGE, "merge")
        paths = [((), before)]
        while paths:  # empty turns never need to repeat a state
            empty, at = paths.pop()
            for after in NEXT[at]:
                offer(before, after, INSERT * len(empty), "insert" if empty else "", empty)
                if after not in empty and len(empty) < 2:
                    paths.append(((*empty, after), after))
    return found


def role_code(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def stretch_costs(roles: list[int]) -> list[int]:
    """The least cost from each state to each state over a stretch of turns, row by row."""
    costs = [[0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for role in roles:
        steps = edits(role).items()
        after = [[NEVER] * 4 for _ in range(4)]
        for (before, then), (cost, _, _) in steps:
            for row, new in zip(costs, after):
                new[then] = min(new[then], row[before] + cost)
        costs = after
    return [c for row in costs for c in row]


def cheapest_states(tables: list[dict[tuple[int, int], int]], entry: int, exits: list[int]) -> list[int]:
    """The states after each step on the cheapest way from ``entry`` to one of ``exits``."""
    cost, back = {entry: 0}, []
    for table in tables:
        best: dict[int, tuple[int, int]] = {}
        for (before, then), step in table.items():
            if before in cost and step < NEVER:
                best[then] = min(best.get(then, (NEVER, 0)), (cost[before] + step, before))
        back.append({then: before for then, (_, before) in best.items()})
        cost = {then: c for then, (c, _) in best.items()}
    state = min((s for s in exits if s in cost), key=lambda s: (cost[s], s))
    states = []
    for step in reversed(back):
        states.append(state)
        state = step[state]
    return states[::-1]


def escaped(text: str) -> str:
    """A text in which nothing reads as a marker: ``<|`` becomes ``<\\|``, and each such escape gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def _summaries(block: pd.DataFrame) -> pd.DataFrame:
    """The cost table of each stretch: the turns of one conversation in one block."""
    rows = [
        (stretch["conv_id"].iloc[0], stretch["block"].iloc[0], stretch_costs([role_code(r) for r in stretch["role"]]))
        for _, stretch in block.sort_values("place").groupby("conv_id", dropna=False, sort=False)
    ]
    return pd.DataFrame(rows, columns=["conv_id", "block", "costs"]).astype({"conv_id": "Int64"})


def _joints(stretches: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each stretch of one conversation."""
    ordered = stretches.sort_values("block")
    tables = [{(i // 4, i % 4): int(c) for i, c in enumerate(costs)} for costs in ordered["costs"]]
    states = cheapest_states(tables, START, ENDS)
    last = [False] * (len(states) - 1) + [True]
    return ordered[["conv_id", "block"]].assign(entry=[START, *states[:-1]], exit=states, last=last)


def _rendered(block: pd.DataFrame, joints: pd.DataFrame) -> pd.DataFrame:
    """Each turn with its repaired role and its part of the chat's text."""
    known = {None if pd.isna(c) else int(c): (a, b, end) for c, a, b, end in zip(joints["conv_id"], joints["entry"], joints["exit"], joints["last"])}
    parts = []
    for conv_id, turns in block.sort_values("place").groupby("conv_id", dropna=False, sort=False):
        before, exit_, last = known.get(None if pd.isna(conv_id) else int(conv_id), (START, None, True))
        codes = [role_code(r) for r in turns["role"]]
        tables = [{pair: cost for pair, (cost, _, _) in edits(code).items()} for code in codes]
        repaired, names, texts = [], [], []
        for code, after, text in zip(codes, cheapest_states(tables, before, ENDS if exit_ is None else [exit_]), turns["text"]):
            _, name, empty = edits(code)[before, after]
            text = escaped(text or "")
            if name.startswith("merge"):
                texts.append(f"\n{text}")
            else:
                close = "" if before == START else "<|end|>\n"
                texts.append(close + "".join(f"<|{ROLES[role]}|>\n<|end|>\n" for role in empty) + f"<|{ROLES[after]}|>\n{text}")
            repaired.append(ROLES[after])
            names.append(name)
            before = after
        if last:
            texts[-1] += "<|end|>\n"
        parts.append(turns[["conv_id", "turn", "role"]].assign(repaired_role=repaired, edit=names, rendered=texts))
    return pd.concat(parts)


def repair_roles(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repair and render conversations (``conv_id, turn, role, text``): one row for each turn.

    Columns ``conv_id, turn, role, repaired_role, edit, rendered``.  A
    conversation's ``rendered`` parts in the order of its turns are its
    whole text for training; ``edit`` names what was done to the turn.  Turns with the
    same number are ordered by role and text, null numbers come first, and a null text
    is empty.  Markers within a text are escaped (see ``escaped``).  Turns without a conversation id form one conversation,
    and no turns give no rows.
    """
    ordered = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text", F.xxhash64("text").alias("tie"))
    order = ["conv_id", "turn", "role", "tie"]
    placed = ordered.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.drop("tie").withColumn("block", F.expr(f"place div {block_turns}")), "chat-turns")
    summaries = placed.select("conv_id", "place", "block", "role").groupBy("block").applyInPandas(
        _summaries, "conv_id bigint, block bigint, costs array<bigint>"
    )
    # Only conversations cut by a border of blocks need to be joined up.
    summaries = stored(summaries, "chat-stretches")
    cut = summaries.groupBy("conv_id").count().where("count > 1").select(F.col("conv_id").alias("cut_id"))
    joints = (
        summaries.join(cut, F.col("conv_id").eqNullSafe(F.col("cut_id")))
        .drop("cut_id")
        .groupBy("conv_id")
        .applyInPandas(_joints, "conv_id bigint, block bigint, entry int, exit int, last boolean")
    )
    return (
        placed.groupBy("block")
        .cogroup(joints.groupBy("block"))
        .applyInPandas(
            _rendered, "conv_id bigint, turn bigint, role string, repaired_role string, edit string, rendered string"
        )
    )
