"""Conversation repair against a search through all cheap repairs.  All turns are made up for the tests."""

import heapq
import random
import re
from hashlib import sha256

from armazem.llm import conversations

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def plain_repair(turns):
    """Least (cost, audit, repaired turns), by always going on from the least unfinished repair."""
    faults, seen = [], set()
    for role, text in turns:
        last = text.strip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return faults, cost, audit, out
        legal = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = "assistant" if legal == "a" else "user"
        heapq.heappush(queue, (cost + 2, audit + "I", i, new[0], (*out, (new, ""))))
        if i < len(turns):
            role, text = turns[i]
            late = faults[i] == "truncated"
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                heapq.heappush(queue, (cost + 2 + late, audit + "R", i + 1, new[0], (*out, (new, text))))
                if role[:1] and role[:1] in legal:
                    heapq.heappush(queue, (cost + late, audit + "K", i + 1, role[0], (*out, (role, text))))


def made_up(rng):
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "Fine. \n", "ß"]
    return [(i, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(texts) if rng.random() < 0.6 else f"Turn {i}.") for i in range(rng.randrange(1, 14))]


def test_repairs_are_the_least(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for conv in range(400):
        turns = made_up(rng)
        kept = [turn for turn in turns if rng.random() < 0.9]
        rows += [(conv, *turn) for turn in kept]
        if kept:
            expected[conv] = kept
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {row.conv_id: row for row in conversations.conversation_faults(docs).collect()}
    repaired = {}
    for row in sorted(conversations.repair_conversations(docs).collect()):
        repaired.setdefault(row.conv_id, []).append((row.role, row.text))
    assert set(found) == set(expected)
    for conv, turns in expected.items():
        numbers, pairs = [turn[0] for turn in turns], [turn[1:] for turn in turns]
        faults, cost, audit, out = plain_repair(pairs)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
        digest = sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        gaps = max(numbers) - min(numbers) + 1 - len(numbers)
        assert tuple(found[conv]) == (conv, gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
        assert repaired.get(conv, []) == list(out) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out))


def test_odd_rows(spark):
    long = "Very long. " * 300_000
    rows = [
        (1, None, None, "Nobody speaks."), (1, None, "user", None), (1, 4, "assistant", long), (1, 4, "assistant", long),
        (None, 1, "user", "Hello."), (None, 2, "assistant", "Hello."), (2, None, "user", " "),
    ]
    docs = spark.createDataFrame([(*row, 1.5) for row in rows], "conv_id bigint, turn int, role string, text string, cost double")
    found = {row.conv_id: row for row in conversations.conversation_faults(docs).collect()}
    assert found[1][1:8] == (0, 1, 1, 0, 2, 8, "RDKD") and found[None][1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[2][1:8] == (0, 1, 0, 0, 0, 3, "D") and found[2].repaired_sha256 == sha256().hexdigest()
    turns = {(row.conv_id, row.turn): (row.role, row.text, row.edit) for row in conversations.repair_conversations(docs).collect()}
    assert turns == {(1, 0): ("user", "Nobody speaks.", "R"), (1, 1): ("assistant", long, "K"), (None, 0): ("user", "Hello.", "K"), (None, 1): ("assistant", "Hello.", "K")}
    assert conversations.conversation_faults(docs.limit(0)).count() == 0


def test_a_long_conversation():
    turns = [("u" if i % 3 else "a", "" if i % 5 else "truncated") for i in range(50_000)]
    (cost, audit, states), short = conversations.least_audits([turns, [("u", "")]])
    assert short == (2, b"KI", [2, 3]) and len(states) == len(audit) and sum(x != 73 for x in audit) == len(turns)
    spent = sum({68: 3, 73: 2, 82: 2, 75: 0}[x] for x in audit)
    places = [x for x in audit if x != 73]
    assert cost == spent + sum(turns[i][1] == "truncated" and x != 68 for i, x in enumerate(places))
