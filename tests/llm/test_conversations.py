"""Conversation repair against a search through all edits; every turn is made up for the tests."""

import hashlib
import itertools
import random
import re

from staffbook.llm import conversations
from staffbook.llm.conversations import Conversation

NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, edits and turns of the best repair, found by trying all of them."""
    seen, options = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        cut = end not in (".", "!", "?")
        choices = [("D", 3, None)]
        if end and (role, text) not in seen:
            choices += [("K", cut, (role, text)), ("R", 2 + cut, ("user", text)), ("R", 2 + cut, ("assistant", text))]
        seen.add((role, text))
        options.append(choices)
    added = [[("I", 2, (NAMES[c], "")) for c in some] for some in ("", "u", "a", "ua")]
    best = None
    for chosen in itertools.product(*options):
        for gaps in itertools.product(added, repeat=len(rows) + 1):
            edits = [*gaps[0]]
            for edit, gap in zip(chosen, gaps[1:]):
                edits += [edit, *gap]
            turns = [t for _, _, t in edits if t]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                found = sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), turns
                best = found if best is None or found[:2] < best[:2] else best
    return best


def test_edits_are_the_cheapest_and_least():
    draw = random.Random(5)
    for _ in range(25):
        rows = [(draw.choice(["system", "user", "assistant", "tool", ""]), draw.choice(["a.", "b", " ", "c!", "d?\n"]))
                for _ in range(draw.randint(0, 3))]
        found, seen = Conversation(), set()
        for n, row in enumerate(rows):
            found.add(n, *row, row in seen)
            seen.add(row)
        cost, audit, turns = cheapest(rows)
        text = "\n".join(f"{r}:{t}" for r, t in turns)
        assert found.report()[5:] == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), rows


def test_long_conversations_are_settled_in_parts(monkeypatch):
    draw = random.Random(6)
    rows = [(draw.choice(["system", "user", "assistant"]), f"{n}{draw.choice('.!?x')}") for n in range(3_000)]

    def report():
        found = Conversation()
        for n, row in enumerate(rows):
            found.add(n, *row, False)
        return found.report()

    whole = report()
    monkeypatch.setattr(conversations, "SETTLE_AFTER", 7)
    assert report() == whole
    monkeypatch.setattr(conversations, "HASH_PRIME", 3)
    assert report() == whole


def test_reports_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
        (2, None, "user", "One."), (2, 7, None, None), (2, 7, "user", "Two"), (None, 1, "assistant", "Alone."),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").selectExpr("*", "1 as cost").repartition(3)
    plans = conversations.plan_repairs(turns)
    found = {r["conv_id"]: r for r in plans.collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 0, 1, 3, "KKKD")
    assert tuple(found[2])[1:8] == (0, 1, 0, 1, 2, 6, "KDR")
    assert tuple(found[None])[1:8] == (0, 0, 0, 0, 0, 2, "IK")
    repaired = conversations.repaired_turns(turns, plans).orderBy("conv_id", "place").collect()
    for key, plan in found.items():
        text = "\n".join(f"{r['role']}:{r['text']}" for r in repaired if r["conv_id"] == key)
        assert hashlib.sha256(text.encode()).hexdigest() == plan["repaired_sha256"]
    assert conversations.plan_repairs(turns.limit(0)).count() == 0
