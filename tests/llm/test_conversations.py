"""Conversation repair against a search over all edits, on turns made up for the tests."""

import hashlib
import random
import re

from adspend.llm import conversations as conv

SOUND = re.compile("(s?(ua)+)?")
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, letters) of the best edits, from the best pair for every last role and number of turns read."""
    faults = list(conv.faults((role, text) for _, role, text in turns))

    def insert(best):
        for _ in range(4):
            for last, (cost, letters) in list(best.items()):
                for role in set(NEXT[last]) - {"s"}:
                    best[role] = min(best.get(role, (1e9,)), (cost + 2, letters + "I"))
        return best

    best = {"": (0, "")}
    for (_, role, _), fault in zip(turns, faults):
        new = {}
        for last, (cost, letters) in insert(best).items():
            ways = [(last, 3, "D")]
            if fault not in ("blank", "duplicate"):
                ways += [(r, 2 + (fault == "truncated"), "R") for r in NEXT[last] if r != "s"]
                ways += [(r, int(fault == "truncated"), "K") for r in NEXT[last] if r == role[:1]]
            for to, more, letter in ways:
                new[to] = min(new.get(to, (1e9,)), (cost + more, letters + letter))
        best = new
    return min(pair for last, pair in insert(best).items() if last in ("", "a"))


def random_turns(rng, count):
    roles = rng.choice([["user", "assistant"], ["user", "assistant", "system", "tool", ""], ["system", "assistant"]])
    texts = [f"{k}." for k in range(count)] + ["cut", "", " \n", "Again!", "x? "]
    return [(k // 2, rng.choice(roles), rng.choice(texts)) for k in range(count)]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(5)
    for count in [*range(9)] * 150 + [60, 400] * 10:
        turns = random_turns(rng, count)
        edits = list(conv.edits(7, turns))
        gaps, *_, cost, letters, digest = conv.summary(edits)
        assert (cost, letters) == cheapest(turns)
        left = [(e.role, e.text) for e in edits if e.edit != "D"]
        assert SOUND.fullmatch("".join(role[0] for role, _ in left))
        assert digest == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest()


def test_only_the_last_turns_are_held():
    given, held = [0], []

    def turns():
        for k in range(5000):
            given[0] = k
            yield k, ["user", "assistant", "assistant"][k % 3], f"{k}."

    for e in conv.edits(1, turns()):
        if e.turn is not None:
            held.append(given[0] - e.turn)
    assert max(held) < 20


def test_rows_in_any_order_with_nulls_and_copies(spark):
    rows = [(1, 2, "user", "Third."), (1, 0, "system", "First."), (1, None, None, None), (1, 2, "user", "Third."),
            (2, 5, "assistant", "Alone."), (None, 0, "user", "No id?"), (3, 0, "user", None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, edit string")
    got = {r.conv_id: tuple(r)[1:8] for r in conv.repair_summary(df.repartition(5)).collect()}
    assert got == {1: (1, 1, 1, 0, 2, 8, "DKKDI"), 2: (0, 0, 0, 0, 0, 2, "IK"), None: (0, 0, 0, 0, 0, 2, "KI"),
                   3: (0, 1, 0, 0, 0, 3, "D")}
    edits = conv.edit_turns(df).where("conv_id = 1 and edit <> 'D'").orderBy("step").collect()
    assert [(e.role, e.text) for e in edits] == [("system", "First."), ("user", "Third."), ("assistant", "")]
    assert conv.edit_turns(df.limit(0)).count() == 0 and conv.repair_summary(df.limit(0)).count() == 0
