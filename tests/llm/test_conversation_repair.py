"""Conversation repair against a plain search; all turns here are made up for the test."""

import hashlib
import random
import re
from functools import cache

import pytest
from linkrank.llm.conversation_repair import conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, edit string"


def plain_repair(rows):
    """Report and repaired lines of one conversation, by trying every edit from the end backwards."""
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, *row[:1], *row[1:]) if row[0] is not None else (False, 0, *row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        letters = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not letters else "duplicate" if (role, text) in seen else "truncated" if letters[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(k, last, inserted):
        """Cheapest cost and edits from row k on, after a turn of role ``last``."""
        ways = [(0, "", ())] if k == len(rows) and last in ("", "a") else []
        follow = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follow]
        if inserted < 3:
            cost, edits, lines = best(k, follow, inserted + 1)
            ways.append((cost + 5, "I" + edits, (f"{name}:", *lines)))
        if k < len(rows):
            cost, edits, lines = best(k + 1, last, 0)
            ways.append((cost + 2, "D" + edits, lines))
            if faults[k] not in ("blank", "duplicate"):
                extra = 5 * (faults[k] == "truncated")
                cost, edits, lines = best(k + 1, follow, 0)
                ways.append((cost + extra + 1, "R" + edits, (f"{name}:{rows[k][2]}", *lines)))
                own = rows[k][1][:1]
                if own == follow or (own == "s" and not last):
                    cost, edits, lines = best(k + 1, own, 0)
                    ways.append((cost + extra, "K" + edits, (f"{rows[k][1]}:{rows[k][2]}", *lines)))
        return min(ways) if ways else (10**9, "~", ())

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def conversations(number, longest):
    rng = random.Random(number)
    texts = ["Yes.", "No!", "cut off", "Why? \n", "", " \t", "é。", "Fine.\x0b", None, "Good.", "Well."]
    rows = []
    for conv in [None, *range(number)]:
        for turn in range(rng.randint(1, longest)):
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {turn}."
            role = "system" if not turn and rng.random() < 0.5 else rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 3, None]), role, text))
            if rng.random() < 0.1:
                rows.append(rows[-1])
    return rows


@pytest.mark.parametrize("number, longest, block_rows", [(150, 9, 4096), (40, 40, 4)])
def test_repair_equals_a_plain_search(spark, number, longest, block_rows):
    rows = conversations(number, longest)
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA).repartition(5)
    repair = repair_conversations(frame, block_rows)
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(repair.turns).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id, hashlib.sha256().hexdigest())) for r in repair.reports.collect()}
    for conv in {row[0] for row in rows}:
        assert got.pop(conv) == plain_repair([row[1:] for row in rows if row[0] == conv])
    assert not got


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.reports.count() == repair.turns.count() == conversation_digests(repair.turns).count() == 0
