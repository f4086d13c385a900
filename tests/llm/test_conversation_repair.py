"""Conversation repair against plain dynamic programming with whole strings. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest

from dagledger.llm import conversation_repair
from dagledger.llm.conversation_repair import Edits, Repair, repair_conversations, summarize_repairs

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and edits of turns given as role, whether they must go, and whether they are cut off."""

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, edits) in list(best.items()):
                option = (cost + 2, edits + "I")
                best[AFTER[state]] = min(best.get(AFTER[state], option), option)
        return best

    best = with_inserts({"": (0, "")})
    for role, must_go, cut_off in turns:
        options = [(s, (cost + 3, edits + "D")) for s, (cost, edits) in best.items()]
        if not must_go:
            for s, (cost, edits) in best.items():
                options.append((AFTER[s], (cost + 2 + cut_off, edits + "R")))
                if role[:1] == AFTER[s] or (role[:1] == "s" and not s):
                    options.append((role[:1], (cost + cut_off, edits + "K")))
        best = {}
        for state, option in options:
            best[state] = min(best.get(state, option), option)
        best = with_inserts(best)
    return min(best[s] for s in ("", "a") if s in best)


@pytest.mark.parametrize("waiting", [1, 3, 1024])
@pytest.mark.parametrize("prime", [3, (1 << 61) - 1])
def test_repair_is_the_cheapest_even_if_hashes_collide(monkeypatch, waiting, prime):
    monkeypatch.setattr(conversation_repair, "_WAITING", waiting)
    monkeypatch.setattr(conversation_repair, "_PRIME", prime)
    rng = random.Random(6)
    for length in [*range(12)] * 15 + [300]:
        turns = [(rng.choice(["user", "assistant", "system", "tool", "user", ""]), rng.random() < 0.2, rng.random() < 0.3) for _ in range(length)]
        given = []
        repair = Repair(lambda edit, role, text: given.append((edit, role)))
        for role, must_go, cut_off in turns:
            repair.add(role, "text", must_go, cut_off)
        cost = repair.finish()
        assert (cost, "".join(edit for edit, _ in given)) == cheapest(turns)
        left = "".join(role[0] for edit, role in given if edit != "D")
        assert left.removeprefix("s").replace("ua", "") == "" and left != "s"


def test_turns_on_which_all_states_agree_are_given_out_early():
    given = []
    repair = Repair(lambda *edit: given.append(edit))
    for k in range(5000):
        repair.add("assistant" if k % 2 else "user", str(k), False, False)
    assert len(given) > 4000
    assert repair.finish() == 0 and len(given) == 5000


def test_lists_of_edits_compare_like_text():
    rng = random.Random(7)
    lists = [(Edits(), "")]
    for _ in range(200):
        edits, text = rng.choice(lists)
        letter = rng.choice("DK")
        if text + letter not in dict((t, e) for e, t in lists):
            lists.append((Edits(edits, letter), text + letter))
    for _ in range(2000):
        (a, x), (b, y) = rng.choices(lists, k=2)
        assert (a < b) == (x < y)


SCHEMA = "conv_id long, turn long, role string, text string, key_a long, known string"


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        rest = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not rest else "duplicate" if (role, text) in seen else "truncated" if rest[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def test_summary_and_turns_of_odd_conversations(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 14)):
            number = rng.choice([turn, turn, turn, None, 3])
            text = rng.choice(["Yes.", "No?", "so and", " \n", "", None, "Fine!\n", "é.", " "])
            rows.append((conv, number, rng.choice(["user", "assistant", "system", None, "bot"]), text, 1, "own"))
    rows += rows[:20] + [(None, 1, "user", "Lost.", 1, "")]
    rng.shuffle(rows)
    conversations = spark.createDataFrame(rows, SCHEMA).repartition(4)
    summary = {r.conv_id: r for r in summarize_repairs(conversations).collect()}
    repaired = sorted((r.conv_id, r.place, r.edit, r.role, r.text) for r in repair_conversations(conversations).collect())
    lines = {c: [f"{r[3]}:{r[4]}" for r in group if r[2] != "D"] for c, group in groupby(repaired, key=lambda r: r[0])}
    whole = {}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            whole.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    assert summary.keys() == whole.keys()
    for conv, turns in whole.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        found = faults(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        cost, audit = cheapest([(role, f in ("blank", "duplicate"), f == "truncated") for (_, role, _), f in zip(turns, found)])
        got = summary[conv]
        assert (got.cost, got.audit) == (cost, audit)
        assert (got.blank, got.duplicate, got.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        assert got.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert summarize_repairs(empty).count() == 0 and repair_conversations(empty).count() == 0
