import hashlib
import random

import numpy as np
import pytest

from bugscope.llm import turns as repair

DUE = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEEP = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "none")
        seen.add((role, text))
    return found


def cheapest(rows):
    """Cost, audit and repaired lines by trying all edits."""
    found, best = faults(rows), [(4 * len(rows) + 1, "", [])]

    def go(i, place, cost, audit, lines):
        if i == len(rows) and place in (0, 3):
            best[0] = min(best[0], (cost, audit, lines))
        if cost > best[0][0]:
            return
        if i < len(rows):
            role, text = rows[i]
            go(i + 1, place, cost + 4, audit + "D", lines)
            if found[i] in ("none", "truncated"):
                cut = 3 * (found[i] == "truncated")
                if (role[:1], place) in KEEP:
                    go(i + 1, KEEP[role[:1], place], cost + cut, audit + "K", [*lines, f"{role}:{text}"])
                go(i + 1, DUE[place][1], cost + cut + 3, audit + "R", [*lines, f"{DUE[place][0]}:{text}"])
        go(i, DUE[place][1], cost + 3, audit + "I", [*lines, f"{DUE[place][0]}:"])

    go(0, 0, 0, "", [])
    return best[0]


def test_block_lookups_find_the_first_of_the_cheapest_audits():
    draw = random.Random(2)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["", "cut off", *(f"whole {i}." for i in range(20))]
    for n in range(8):
        for _ in range(40):
            rows = [(draw.choice(roles[:3] if draw.random() < 0.7 else roles), draw.choice(texts)) for _ in range(n)]
            codes = [4 * ("sua".find(role[:1]) % 4 if role else 3) + repair.FAULTS.index(f) for (role, _), f in zip(rows, faults(rows))]
            cost, edits, tail = repair.cheapest_edits(np.array(codes, dtype=np.int64))
            assert (cost, ("".join(edits) + tail).translate(str.maketrans("uaUA", "IIRR"))) == cheapest(rows)[:2]


# The conversations below are made up for these tests.
MADE_UP = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello."), (5, "user", "Bye."), (6, "assistant", "Bye.")],
    2: [(0, "assistant", "I begin."), (1, "assistant", "And go on, cut off"), (1, "assistant", "And go on, cut off")],
    3: [(None, "tool", " \t\n"), (None, "user", "No turn."), (3, "assistant", "Ça va !")],
    4: [(2, "", ""), (2, None, None)],
    5: [(i, "user" if i % 2 else "assistant", f"{'x' * (i % 7 * 500)} {i % 40}{'.' * (i % 5 > 0)}") for i in range(120)],
}


@pytest.mark.parametrize("piece_bits", [2, 10])
def test_whole_conversations(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(repair, "PIECE_BITS", piece_bits)
    rows = [(conv, turn, role, text, "other") for conv, turns in MADE_UP.items() for turn, role, text in turns]
    table = spark.createDataFrame([*rows, (None, 1, "user", "Hi.", "other")], "conv_id long, turn long, role string, text string, at string").repartition(5)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 9, None)], "conv_id long")
    got = {r.conv_id: r for r in repair.conversation_audits(table, ids).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 9]
    assert tuple(got[9]) == (9, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for conv, turns in MADE_UP.items():
        given = [(role or "", text or "") for _, role, text in turns]
        kinds, r = faults(given), got[conv]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(given, given[1:]))
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        if len(turns) < 10:
            cost, audit, lines = cheapest(given)
            assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert len(got[5].audit) >= 120


def test_without_rows(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.conversation_audits(table, table).collect() == []
