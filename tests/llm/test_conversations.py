"""Conversation repair against a trial of every combination of edits. All turns are made up for these tests."""

import hashlib
import itertools
import random
import re

import pytest

from wharf.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string, step string"
INSERTS = ["", "u", "a", "ua", "au"]
SOUND = re.compile("(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def cheapest_by_trial(turns):
    """(cost, letters, mended turns) of the best of all combinations; turns are (role, text) pairs."""
    options = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        cut = fault == "truncated"
        stays = [(cut, "K", role[:1], (role, text)), *((2 + cut, "R", r, (NAMES[r], text)) for r in "ua")]
        options.append([(3, "D", "", None), *([] if fault in ("blank", "duplicate") else stays)])
    best = None
    for edits in itertools.product(*options):
        for gaps in itertools.product(INSERTS, repeat=len(turns) + 1):
            if not SOUND.fullmatch("".join(g + e[2] for g, e in zip(gaps, [*edits, (0, "", "", None)]))):
                continue
            cost = sum(e[0] for e in edits) + 2 * sum(map(len, gaps))
            letters = "".join("I" * len(g) + e[1] for g, e in zip(gaps, [*edits, (0, "", "", None)]))
            if best is None or (cost, letters) < best[:2]:
                new = [[(NAMES[r], "") for r in g] for g in gaps]
                mended = [x for g, e in zip(new, [*edits, (0, "", "", None)]) for x in [*g, e[3]] if x]
                best = (cost, letters, mended)
    return best


def random_conversations(n, longest):
    rng = random.Random(longest)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool"], ["Yes.", "No!", "well", "", " \n", "Why? "]
    return [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, longest))] for _ in range(n)]


def test_edits_against_every_combination(spark):
    talks = random_conversations(120, 3)
    rows = [(c, t, *turn, None, "x") for c, talk in enumerate(talks) for t, turn in enumerate(talk)]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in conversations.audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(talks)
    for c, talk in enumerate(talks):
        cost, letters, mended = cheapest_by_trial(talk)
        text = "\n".join(f"{role}:{text}" for role, text in mended)
        assert (found[c].cost, found[c].audit) == (cost, letters), talk
        assert found[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        faults = faults_of(talk)
        assert [found[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in talk]
        assert found[c].illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def plain_table_search(turns):
    """(cost, letters) by keeping the best whole string for every state, without dropping any state."""
    best = {"": (0, "")}
    after = {"": "u", "s": "u", "u": "a", "a": "u"}

    def better(table, state, value):
        if state not in table or value < table[state]:
            table[state] = value

    def insert(table):
        for _ in range(2):
            for state, (cost, letters) in list(table.items()):
                better(table, after[state], (cost + 2, letters + "I"))
        return table

    for (role, _), fault in zip(turns, faults_of(turns)):
        new, cut = {}, fault == "truncated"
        for state, (cost, letters) in insert(best).items():
            better(new, state, (cost + 3, letters + "D"))
            if fault not in ("blank", "duplicate"):
                better(new, after[state], (cost + 2 + cut, letters + "R"))
                if role[0] == after[state] or (role[0] == "s" and state == ""):
                    better(new, role[0], (cost + cut, letters + "K"))
        best = new
    return min(value for state, value in insert(best).items() if state in ("", "a"))


def test_long_conversations():
    for talk in [*random_conversations(300, 60), [("user", f"{i}.") for i in range(300)]]:
        turns = [conversations.Turn(0, role, text, fault) for (role, text), fault in zip(talk, faults_of(talk))]
        letters = "".join(edits for edits, _, _ in conversations.cheapest_edits(turns))
        assert letters == plain_table_search(talk)[1]


def test_edits_leave_once_they_are_certain():
    """A sound conversation is never held back by more than a few turns."""
    read = []

    def turns():
        for i in range(10_000):
            read.append(i)
            yield conversations.Turn(i, "user" if i % 2 == 0 else "assistant", f"{i}.", None)

    for done, _ in enumerate(conversations.cheapest_edits(turns())):
        assert len(read) - done < 10


@pytest.mark.parametrize("n_parts", [1, 5])
def test_odd_rows(spark, n_parts):
    rows = [
        (1, None, "user", "Hi.", None, None), (1, 4, "assistant", "Hello.", None, None), (1, 9, None, "Who?", None, None),
        (1, 9, None, "Who?", None, None), (2, None, "user", None, None, None), (None, 1, "user", "Hi.", None, None),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(n_parts)
    found = {r.conv_id: r[1:8] for r in conversations.audit(turns).collect()}
    assert found == {1: (4, 0, 1, 0, 2, 6, "KKDD"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KI")}
    edits = conversations.repair(turns.where("conv_id is null")).orderBy("step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [("K", "user", "Hi."), ("I", "assistant", "")]
    assert conversations.audit(turns.limit(0)).count() == 0
