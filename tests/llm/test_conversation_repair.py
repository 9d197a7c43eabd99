"""Conversation repair against a search over all audits; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from servicerlake.llm.conversation_repair import cheapest_edits, describe_all, repair

SOUND = re.compile(r"(s?(ua)+)?")


def every_audit(initials, faults):
    """The cheapest edits by trying all of them, with as many insertions as could ever pay."""
    best = None
    choices = [("D",) if f in "bd" else ("D", "K", "R") for f in faults]
    for edits in itertools.product(*choices):
        for inserts in itertools.product(range(3), repeat=len(edits) + 1):
            audit, options = "", [("", 0)]
            for k in range(len(edits) + 1):
                audit += "I" * inserts[k]
                options = [(r + "".join(x), c + 2 * inserts[k]) for r, c in options for x in itertools.product("ua", repeat=inserts[k])]
                if k < len(edits):
                    audit += edits[k]
                    own = faults[k] == "t"
                    options = ([(r, c + 3) for r, c in options] if edits[k] == "D" else
                               [(r + initials[k], c + own) for r, c in options] if edits[k] == "K" else
                               [(r + x, c + 2 + own) for r, c in options for x in "ua"])
            for roles, cost in options:
                if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                    best = cost, audit
    return best


def test_cheapest_edits_equal_a_search_over_all_audits():
    draw = random.Random(5)
    cases = [("", ""), ("s", "-"), ("u", "-"), ("au", "--"), ("t", "t"), (" ", "-")]
    cases += [("".join(draw.choices("uas", (5, 5, 1), k=n)), "".join(draw.choices("-tbd", (6, 2, 1, 1), k=n)))
              for n in (1, 2, 3, 3, 3, 4) * 8]
    for initials, faults in cases:
        assert cheapest_edits(initials, faults) == every_audit(initials, faults), (initials, faults)


def forward_only(initials, faults):
    """The least (cost, audit) by filling the lattice row by row."""
    follows, inf = {"": "u", "s": "u", "u": "a", "a": "u"}, (10**9, "")
    state = {"": (0, ""), "s": inf, "u": inf, "a": inf}

    def inserted():
        for _ in range(3):
            for s, (cost, audit) in list(state.items()):
                state[follows[s]] = min(state[follows[s]], (cost + 2, audit + "I"))

    inserted()
    for initial, fault in zip(initials, faults, strict=True):
        new = {s: (cost + 3, audit + "D") for s, (cost, audit) in state.items()}
        for s, (cost, audit) in state.items():
            if fault not in "bd":
                own = fault == "t"
                new[follows[s]] = min(new[follows[s]], (cost + 2 + own, audit + "R"))
                if initial == follows[s] or (initial == "s" and s == ""):
                    new[initial] = min(new[initial], (cost + own, audit + "K"))
        state = new
        inserted()
    return min(state[""], state["a"])


def test_long_conversations_equal_a_pass_over_the_lattice():
    draw = random.Random(7)
    for n in (30, 200, 1000):
        for weights in ((5, 5, 1), (9, 1, 0)):
            initials, faults = "".join(draw.choices("uas", weights, k=n)), "".join(draw.choices("-tbd", (12, 2, 1, 1), k=n))
            assert cheapest_edits(initials, faults) == forward_only(initials, faults)


def test_repaired_turns_and_their_description(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 3, "assistant", "Hello"),
            (2, 5, "assistant", "So."), (2, None, "user", "And?"), (3, 1, "user", " \t"), (3, 2, None, None),
            (None, 1, "user", "A."), (None, 2, "assistant", "B!"), (5, 1, "tool", "x. ")]
    conversations = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, cost string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, None, 4, 5, 1)], "conv_id long")
    digest = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    found = sorted((tuple(r) for r in describe_all(conversations, ids).collect()), key=str)
    assert found == sorted([
        (1, 1, 0, 1, 1, 1, 4, "KKKD", digest("system:Be kind.", "user:Hi.", "assistant:Hello")),
        (2, 0, 0, 0, 0, 0, 0, "KK", digest("user:And?", "assistant:So.")),
        (3, 0, 2, 0, 0, 1, 6, "DD", digest()),
        (None, 0, 0, 0, 0, 0, 0, "KK", digest("user:A.", "assistant:B!")),
        (4, 0, 0, 0, 0, 0, 0, "", digest()),
        (5, 0, 0, 0, 0, 0, 3, "D", digest())], key=str)
    turns = repair(conversations).where("conv_id = 1").orderBy("step").collect()
    assert [(t.edit, t.new_role, t.new_text, t.fault) for t in turns] == [
        ("K", "system", "Be kind.", None), ("K", "user", "Hi.", None), ("K", "assistant", "Hello", "truncated"), ("D", None, None, "duplicate")]
    assert describe_all(conversations.where("false"), ids.where("false")).count() == 0


def test_one_conversation_of_very_many_turns(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_001)]
    found = describe_all(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), spark.range(1, 2).toDF("conv_id")).first()
    assert (found.cost, found.audit) == (2, "K" * 20_000 + "KI")
