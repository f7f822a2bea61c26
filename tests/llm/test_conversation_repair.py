"""Repair of conversations against a search over all edits. All turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from tierwise.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, conv string, at int"


def _conversations():
    rnd = random.Random(3)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why? ", "More."]
    rows = []
    for conv in range(60):
        for turn in range(rnd.randint(1, 9) if conv else 90):
            role = rnd.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
            text = rnd.choice(texts) if rnd.random() < 0.6 else f"Turn {rnd.randint(0, 400)}."
            rows.append((conv or None, turn if rnd.random() < 0.95 else None, role, text, "clash", 7))
    return rows + rows[5:9]


def _cheapest(turns):
    """The least (cost, edits, roles) by trying every edit."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}

    @lru_cache(None)
    def best(k, last, inserted):
        found = [(0, "", ())] if k == len(turns) and last in ("", "a") else []
        add = lambda cost, edit, role, rest: found.append((cost + rest[0], edit + rest[1], (role, *rest[2])))
        role = "a" if last == "u" else "u"
        if inserted < 4:
            add(5, "I", role, best(k, role, inserted + 1))
        if k < len(turns):
            initial, fault = turns[k]
            add(2, "D", None, best(k + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                add(1 + extra, "R", role, best(k + 1, role, 0))
                if (last, initial) in follow:
                    add(extra, "K", "=", best(k + 1, initial, 0))
        return min(found, key=lambda f: f[:2]) if found else (10 ** 9, "", ())

    return best(0, "", 0)


def _expected(rows):
    convs = {}
    for conv, turn, role, text, *_ in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, " " if role is None else role,
                                           " " if text is None else text))
    out = {}
    for conv, turns in convs.items():
        turns.sort()
        seen, faults = set(), []
        for _, _, role, text in turns:
            solid = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults.append("blank" if not solid else "duplicate" if (role, text) in seen
                          else None if solid[-1] in ".!?" else "truncated")
            seen.add((role, text))
        cost, audit, roles = _cheapest(tuple((t[2][:1], f) for t, f in zip(turns, faults)))
        lines, k = [], 0
        for edit, role in zip(audit, roles):
            name = {"u": "user", "a": "assistant"}.get(role)
            if edit == "I":
                lines.append(f"{name}:")
            else:
                if edit != "D":
                    lines.append(f"{name or turns[k][2]}:{turns[k][3]}")
                k += 1
        numbers = {t[1] for t in turns if t[0]}
        out[conv if conv is None else str(conv)] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return out


@pytest.mark.parametrize("unit_bits", [1, 17])
def test_repairs_are_the_cheapest_and_first(spark, unit_bits):
    rows = _conversations()
    repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), unit_bits)
    found = {r.conv: tuple(r)[1:] for r in conversation_digests(repaired).collect()}
    expected = _expected(rows)
    assert found.keys() == expected.keys()
    for conv in expected:
        assert found[conv] == expected[conv], conv


def test_no_turns(spark):
    assert conversation_digests(repair_conversations(spark.createDataFrame([], SCHEMA))).isEmpty()
