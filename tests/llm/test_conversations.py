"""Repair of conversations against a search over whole edit lists.

All turns are made up for the tests, broken ones included.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from tallyflow.llm.conversations import conversation_summary, repair

SCHEMA = "conv_id long, turn long, role string, text string, edit string, part int"
GOOD = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost, initials and digest of the best edit list, by trying lists in order of cost, then initials."""
    found, queue = faults(rows), [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, roles, texts = heapq.heappop(queue)
        if i == len(rows) and GOOD.fullmatch(roles):
            return cost, audit, hashlib.sha256("\n".join(texts).encode()).hexdigest()
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + role[0], (*texts, f"{role}:")))
        if i < len(rows):
            _, own, text = rows[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles, texts))
            if found[i] not in ("blank", "duplicate"):
                cost += 3 * (found[i] == "truncated")
                heapq.heappush(queue, (cost, audit + "K", i + 1, roles + (own[:1] or "?"), (*texts, f"{own}:{text}")))
                for role in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 3, audit + "R", i + 1, roles + role[0], (*texts, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", None, "tool", ""], ["Yes.", "No!", "And then", " \t", "", None, "Why? "]
    rows = [(c, rng.choice([None, *range(5)]), rng.choice(roles), rng.choice(texts)) for c in range(60) for _ in range(rng.randrange(1, 6))]
    table = spark.createDataFrame([(*r, "own", 1) for r in rows], SCHEMA)
    got = {r.conv_id: r for r in conversation_summary(repair(table)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv in got:
        own = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        r, kinds, turns = got[conv], faults(own), {t for t, _, _ in own if t is not None}
        assert (r.cost, r.audit, r.repaired_sha256) == cheapest(own)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_a_long_conversation_and_many_copies(spark):
    """One conversation of many blocks and tasks, with a turn that was stored 5,000 times."""
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}" + "x" * (t % 7) + ".") for t in range(3000)]
    lost = {700, 1501}
    table = spark.createDataFrame([r for r in rows if r[1] not in lost] + [rows[10]] * 4999, "conv_id long, turn long, role string, text string")
    r = conversation_summary(repair(table)).first()
    assert (r.duplicate, r.gaps, r.cost) == (4999, 2, 4 * 4999 + 6)
    assert r.audit.count("D") == 4999 and r.audit.count("I") == 2
    assert sum(a == b for a, b in zip(r.audit, "K" * 11 + "D" * 4999)) == 5010


def test_no_turns(spark):
    assert conversation_summary(repair(spark.createDataFrame([], SCHEMA))).count() == 0
