import hashlib
import random
import re

import pytest

from folioscope.llm import turn_repair

TURNS = "conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")


def first_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end not in ".!?" else "-")
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Tries every way to edit the turns that costs no more than deleting all."""
    faults, found = first_faults(rows), []

    def go(i, cost, audit, out):
        if cost > 2 * len(rows):
            return
        if i == len(rows) and LEGAL.fullmatch("".join(role[:1] or "?" for role, _ in out)):
            found.append((cost, audit, tuple(out)))
        for role in ("user", "assistant"):
            go(i, cost + 5, audit + "I", [*out, (role, "")])
        if i < len(rows):
            role, text = rows[i]
            go(i + 1, cost + 2, audit + "D", out)
            if faults[i] in "t-":
                more = 5 if faults[i] == "t" else 0
                go(i + 1, cost + more, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, cost + more + 1, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return min(found)


def expected(turns):
    rows = [(role or "", text or "") for _, role, text in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    faults, (cost, audit, out) = first_faults(rows), cheapest(rows)
    pairs = [(a[:1] + b[:1]) for (a, _), (b, _) in zip(rows, rows[1:])]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, digest)


def results(spark, rows, schema=TURNS):
    report, repaired = turn_repair.repair(spark.createDataFrame(rows, schema))
    digests = {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.digests(repaired).collect()}
    return {r["conv_id"]: (*tuple(r)[1:], digests.get(r["conv_id"])) for r in report.collect()}


def random_turns(draw, n):
    """Made-up turns, with the faults that the repair is for."""
    numbers = sorted(draw.sample(range(20), n))
    first = [None] if draw.random() < 0.2 else numbers[:1]
    return [(turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(["Yes.", "No!", f"Line {turn}.", "cut off", " ", None, "One.\n"]))
            for turn in first + numbers[1:]]


@pytest.mark.parametrize("block_bits", [12, 1])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, block_bits):
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", block_bits)
    draw = random.Random(block_bits)
    talks = {i: random_turns(draw, draw.randint(1, 6)) for i in range(150)} | {None: random_turns(draw, 4)}
    got = results(spark, [(i, *turn) for i, turns in talks.items() for turn in turns])
    for i, turns in talks.items():
        assert got[i] == expected(turns), turns


def test_long_conversations_cost_the_same_in_blocks(spark, monkeypatch):
    draw = random.Random(9)
    rows = [(1, i, draw.choice(["user", "assistant", "system"]), draw.choice([f"Line {i}.", f"cut {i}"])) for i in range(5000)]
    whole = results(spark, rows)
    monkeypatch.setattr(turn_repair, "BLOCK_BITS", 5)
    assert results(spark, rows) == whole
    assert len(whole[1][6].replace("I", "")) == 5000


def test_turns_of_one_number_and_repeated_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes.")]
    (gaps, blank, duplicate, truncated, illegal, cost, audit, digest), = results(spark, rows).values()
    assert (gaps, blank, duplicate, truncated, illegal, cost, audit) == (0, 0, 2, 0, 2, 4, "KDKD")
    assert digest == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()


def test_no_turns(spark):
    assert results(spark, []) == {}
