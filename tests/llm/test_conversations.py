"""Conversation repair against an exhaustive search; all turns are made up for the test."""

import hashlib
import itertools
import random
import re

from cinelake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(turns):
    """First fault of each (role, text) in order."""
    seen, out = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\v\f\r")
        out.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and turns of the best repair among all edits with at most two inserted turns in a row."""
    best = None
    faults = faults_of(turns)
    gaps = ["", "u", "a", "ua", "au"]
    for edits in itertools.product("DKua", repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        for inserts in itertools.product(gaps, repeat=len(turns) + 1):
            cost, audit, out = 3 * len("".join(inserts)), "I" * len(inserts[0]), [(r, "") for r in inserts[0]]
            for (role, text), edit, fault, more in zip(turns, edits, faults, inserts[1:]):
                cost += {"D": 4, "K": 0}.get(edit, 3) + 3 * (fault == "truncated" and edit != "D")
                audit += ("R" if edit in "ua" else edit) + "I" * len(more)
                out += [(role if edit == "K" else edit, text)] * (edit != "D") + [(r, "") for r in more]
            if SOUND.fullmatch("".join(r[:1] or "?" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, out)
    names = {"u": "user", "a": "assistant"}
    return best[0], best[1], "\n".join(f"{names.get(r, r)}:{t}" for r, t in best[2])


def test_repairs_match_an_exhaustive_search(spark):
    rng = random.Random(3)
    roles = ["user", "assistant", "user", "assistant", "system", "robot", ""]
    talks = {i: [(rng.choice(roles), rng.choice(["Yes.", "No!", "and", " ", "", "Why?", "Ah. "])) for _ in range(rng.randint(1, 4))] for i in range(60)}
    talks[60] = [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello.")]
    rows = [(i, turn, role, text, 0) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    found = {r["conv_id"]: r for r in conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for i, talk in talks.items():
        cost, audit, text = cheapest(talk)
        faults, initials = faults_of(talk), [role[:1] for role, _ in talk]
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), talk
        assert found[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest(), talk
        assert [found[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[i]["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_nulls_gaps_and_a_very_long_conversation(spark):
    rows = [(1, None, None, None, 0), (1, 2, "user", "Hi.", 0), (1, 5, "assistant", "Hello.", 0), (None, 1, "user", "Alone.", 0), (2, None, "user", "A.", 0)]
    rows += [(3, t, "user" if t % 2 == 0 else "assistant", f"Turn {t}." + " word" * 200 + ".", 0) for t in range(20_000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = {r["conv_id"]: r for r in conversations.repair_report(turns).collect()}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["audit"]) == (2, 1, "DKK")
    assert found[None]["audit"] == "KI" and found[2]["gaps"] == 0
    assert found[3]["audit"] == "K" * 20_000 and found[3]["cost"] == 0
    repaired = conversations.repaired_turns(turns, conversations.plan_repairs(turns)).filter("conv_id = 1").orderBy("place").collect()
    assert [(r["edit"], r["role"], r["text"]) for r in repaired] == [("K", "user", "Hi."), ("K", "assistant", "Hello.")]
    assert conversations.repair_report(turns.limit(0)).count() == 0
