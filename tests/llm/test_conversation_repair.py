"""Conversation repair against an enumeration of all edits. The messages are made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from riskloom.llm import conversation_repair as repair

COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}


def _faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen
                      else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return faults


def _expected(rows):
    """Tries every edit of every message with up to two insertions before each and at the end."""
    faults, best = _faults(rows), None
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for fault in faults]
    gaps = [["", "u", "a", "ua", "au"]] * (len(rows) + 1)
    for edits in itertools.product(*choices):
        base = sum(COSTS[e[0]] + 3 * (f == "truncated" and e != "D") for e, f in zip(edits, faults))
        if best and base > best[0]:
            continue
        for inserted in itertools.product(*gaps):
            cost = base + 3 * sum(map(len, inserted))
            if best and cost > best[0]:
                continue
            audit, roles, texts = "I" * len(inserted[0]), inserted[0], [(i, "") for i in inserted[0]]
            for edit, (_, role, text), new in zip(edits, rows, inserted[1:]):
                audit += edit[0] + "I" * len(new)
                if edit != "D":
                    roles += edit[1:] or role[:1]
                    texts.append((edit[1:] or role, text))
                roles += new
                texts += [(i, "") for i in new]
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, texts
    names = {"u": "user", "a": "assistant"}
    lines = "\n".join(f"{names.get(role, role)}:{text}" for role, text in best[2])
    turns = [turn for turn, _, _ in rows if turn is not None]
    initials = [role[:1] for _, role, _ in rows]
    return {"gaps": max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": best[0], "audit": best[1], "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest()}


@pytest.mark.parametrize("block_messages", [2, 1 << 16])
def test_repairs_match_enumeration(spark, monkeypatch, block_messages):
    """With tiny blocks most conversations cross several."""
    monkeypatch.setattr(repair, "BLOCK_MESSAGES", block_messages)
    random.seed(6)
    conversations = {}
    for number in range(60):
        rows = []
        for turn in sorted(random.sample(range(9), random.randint(1, 4))):
            role = random.choice(["system", "user", "user", "assistant", "assistant", "tool", " "])
            text = random.choice(["Yes.", "Why? ", "No end", " \n", "", f"Text {turn}!", f"Text {turn}"])
            rows += [(turn if turn or number % 2 else None, role, text)] * random.choice([1, 1, 1, 2])
        conversations[number] = rows[:4]
    table = [(number, turn, None if role == " " else role, None if text == " " else text, "clash")
             for number, rows in conversations.items() for turn, role, text in rows]
    random.shuffle(table)
    messages = spark.createDataFrame(table, "conv_id long, turn long, role string, text string, place string")
    found = {row["conv_id"]: row.asDict() for row in repair.repair_report(
        repair.repaired_conversations(messages)).collect()}
    assert found == {number: {"conv_id": number, **_expected(rows)} for number, rows in conversations.items()}


def test_long_uniform_conversations():
    """Powers and halving give what single steps give."""
    for symbols in ("u" * 1000, "ua" * 500, "s" + "A" * 777, "x" * 300, "sssuuuaaaoooUUUAAA" * 20):
        cost, audit = repair.costs_before(symbols)[repair.START], repair.cheapest_edits(symbols)
        steps = repair.AT_END
        for symbol in reversed(symbols):
            steps = tuple((repair._power(symbol, 0) + steps).min(axis=1))
        made = audit[0] + "I" * repair.MISSING_AT_END[audit[1]]
        unfinished = sum(edit != "D" and symbol.isupper() for edit, symbol in zip(made.replace("I", ""), symbols))
        assert cost == steps[repair.START] == sum(COSTS[edit] for edit in made) + 3 * unfinished
    assert repair.cheapest_edits("") == ("", repair.START)


def test_messages_of_the_repair(spark):
    rows = [(1, 0, "user", "Hello.", 0), (1, 1, "user", "Anyone there?", 0), (None, None, None, None, 0)]
    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, step int")
    made = repair.repaired_conversations(messages).orderBy("conv_id", "place", "step").collect()
    assert [(r["conv_id"], r["edit"], r["speaker"], r["new_text"]) for r in made] == [
        (None, "D", None, None), (1, "K", "user", "Hello."), (1, "R", "assistant", "Anyone there?")]
    assert repair.repair_report(repair.repaired_conversations(messages.limit(0))).count() == 0
