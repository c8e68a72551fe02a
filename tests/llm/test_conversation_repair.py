"""Repaired conversations against all possible edits; the turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql import functions as F

from lakefeeds.llm import conversation_repair
from lakefeeds.llm.conversation_repair import repair

SCHEMA = "conv_id long, turn long, role string, text string, code int"


def brute_force(turns):
    """The result for some turns, from every choice of edits with up to two inserts at a place."""
    turns = [(" " if role is None else role, " " if text is None else text) for _, role, text in turns]
    faults = []
    for i, turn in enumerate(turns):
        bare = turn[1].strip(" \t\n\x0b\x0c\r")
        faults.append(1 if not bare else 2 if turn in turns[:i] else 3 if bare[-1] not in ".!?" else 0)
    found = []
    for inserts in product(range(3), repeat=len(turns) + 1):
        for edits in product("DKR", repeat=len(turns)):
            if any(f in (1, 2) and e != "D" for f, e in zip(faults, edits, strict=True)):
                continue
            # Each inserted or rerolled turn may get either role.
            slots = []
            for n, edit, turn, fault in zip(inserts, [*edits, ""], [*turns, None], [*faults, 0], strict=True):
                slots += [[("I", 3, role, "") for role in ("user", "assistant")]] * n
                extra = 3 if fault == 3 else 0
                if edit == "D":
                    slots.append([("D", 4, None, None)])
                elif edit == "K":
                    slots.append([("K", extra, *turn)])
                elif edit == "R":
                    slots.append([("R", 3 + extra, role, turn[1]) for role in ("user", "assistant")])
            floor = sum(min(s[1] for s in slot) for slot in slots)
            if found and floor > found[0][0]:
                continue
            for chosen in product(*slots):
                kept = [c for c in chosen if c[2] is not None]
                if re.fullmatch("(s?(ua)+)?", "".join(c[2][:1] or "?" for c in kept)):
                    text = "\n".join(f"{role}:{text}" for _, _, role, text in kept)
                    found.append((sum(c[1] for c in chosen), "".join(c[0] for c in chosen),
                                  sha256(text.encode()).hexdigest()))
                    found = [min(found)]
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (*[faults.count(f) for f in (1, 2, 3)], illegal, *found[0])


def order(turn):
    number, role, text = turn
    return (number is not None, number or 0, " " if role is None else role, " " if text is None else text)


def spread_over(tasks, monkeypatch):
    marked, keys = conversation_repair._marked, ["conv_id", "turn", "role", "text"]
    monkeypatch.setattr(conversation_repair, "PIECE", 5)
    monkeypatch.setattr(conversation_repair, "_marked", lambda turns: marked(turns).repartitionByRange(
        tasks, *keys).sortWithinPartitions(*keys))


@pytest.mark.parametrize("tasks", [1, 7])
def test_repairs_are_the_cheapest_edits(spark, tasks, monkeypatch):
    """Also for conversations that are spread over several tasks, in pieces of a few characters."""
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
    texts = ["Yes.", "No!\n", "Cut", "Why? ", "", None, "\t", "Då är det så."]
    talks = {n: [(rng.choice([None, *range(6)]), rng.choice(roles[:5 + 3 * (n % 2)]), rng.choice(texts))
                 for _ in range(rng.randrange(1, 5))] for n in range(60)}
    rows = [(conv, *turn, 1) for conv, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    spread_over(tasks, monkeypatch)
    found = {r.conv_id: r for r in repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for conv, turns in talks.items():
        row, numbers = found[conv], {t[0] for t in turns if t[0] is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row.blank, row.duplicate, row.truncated, row.illegal, row.cost, row.audit,
                row.repaired_sha256) == brute_force(sorted(turns, key=order))


def test_a_long_conversation_spans_tasks(spark, monkeypatch):
    """Fragments in nine tasks give the same result as one task."""
    rng = random.Random(6)
    rows = [(1, n, rng.choice(["user", "assistant", "tool"]), f"{n}{rng.choice('.!x')}", 0) for n in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    results = []
    for tasks in (1, 9):
        with monkeypatch.context() as patch:
            spread_over(tasks, patch)
            results += repair(table).collect()
            crossings = conversation_repair._marked(table).select("conv_id", F.spark_partition_id().alias("task"))
            assert crossings.distinct().count() == tasks
    one, nine = results
    assert one == nine
    assert len(one.audit.replace("I", "")) == 3000


def test_no_turns_give_no_conversations(spark):
    assert repair(spark.createDataFrame([], SCHEMA).withColumn("audit", F.lit(1))).count() == 0
