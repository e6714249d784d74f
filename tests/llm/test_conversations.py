"""Conversation repair against a plain cheapest-path search.  All turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from specimatch.llm.conversations import BLANKS, repair_report, repair_turns, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, label string, no string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest_repair(turns):
    """(faults, cost, audit, lines) by uniform-cost search over (cost, audit)."""
    faults, seen = [], set()
    for turn in turns:
        bare = turn[1].rstrip(BLANKS)
        faults.append("blank" if not bare else "duplicate" if turn in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add(turn)
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return faults, cost, audit, lines
        if (i, last) in done:
            continue
        done.add((i, last))
        allowed = [r for r in ROLES if r in FOLLOWS[last]]
        steps = [(2, "I", i, r, (f"{ROLES[r]}:",)) for r in allowed]
        if i < len(turns):
            role, text = turns[i]
            steps.append((3, "D", i + 1, last, ()))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                steps += [(2 + extra, "R", i + 1, r, (f"{ROLES[r]}:{text}",)) for r in allowed]
                if role[0] in FOLLOWS[last]:
                    steps.append((extra, "K", i + 1, role[0], (f"{role}:{text}",)))
        for more, letter, at, now, line in steps:
            heapq.heappush(queue, (cost + more, audit + letter, at, now, lines + line))


def random_conversations(seed, sizes):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", "Fine. ", "é"]
    return {c: [(rng.choice(["user", "assistant", "system", "tool"]), rng.choice(texts) if rng.random() < 0.5 else f"Line {i}.")
                for i in range(n)] for c, n in enumerate(sizes)}


@pytest.mark.parametrize("block_rows", [3, 1000])
def test_report_equals_plain_search(spark, block_rows):
    made = random_conversations(1, [1, 2, 3, 5, 8, 13, 40] * 3)
    rows = [(c, i, role, text, "x", "y") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), block_rows).collect()}
    assert set(got) == set(made)
    for c, turns in made.items():
        faults, cost, audit, lines = cheapest_repair(turns)
        assert (got[c]["audit"], got[c]["cost"]) == (audit, cost), turns
        assert [got[c][k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        assert got[c]["repaired_sha256"] == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        assert got[c]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_nulls_repeats_and_gaps(spark):
    rows = [(1, None, "user", "Hi.", "", ""), (1, 3, "assistant", "Hello.", "", ""), (1, 7, "user", None, "", ""),
            (None, 1, "user", "Hi.", "", ""), (None, 1, "user", "Hi.", "", ""), (None, 2, None, "Hello.", "", ""),
            (2, None, None, None, "", "")]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["audit"]) == (3, 1, "KKD")
    assert (got[None]["duplicate"], got[None]["illegal"], got[None]["audit"]) == (1, 2, "KDR")
    assert (got[2]["gaps"], got[2]["audit"], got[2]["repaired_sha256"]) == (0, "D", hashlib.sha256().hexdigest())


def test_repaired_turns_alternate_and_keep_long_texts(spark):
    long = "word " * 50_000 + "end."
    rows = [(1, 0, "system", "Be kind.", "", ""), (1, 1, "assistant", long, "", ""), (1, 2, "user", "So?", "", "")]
    got = repaired_turns(repair_turns(spark.createDataFrame(rows, SCHEMA))).orderBy("no", "place").collect()
    assert [r["role"] for r in got] == ["system", "user", "assistant", "user", "assistant"]
    assert [r["text"] for r in got] == ["Be kind.", "", long, "So?", ""]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
