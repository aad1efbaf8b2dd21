"""Repair of conversations against a search through all edits; the turns are made up for the test."""

import hashlib
import random
import re

from starlathe.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn long, role string, text string, repeated string"


def cheapest(turns):
    """Cost, edits and output of the best repair among all with at most four inserts."""
    best, seen, faults = None, set(), []
    for turn in turns:
        end = turn[1].strip()[-1:]
        faults.append("unusable" if not end or turn in seen else "truncated" if end not in ".!?" else None)
        seen.add(turn)

    def go(at, cost, edits, output, inserts):
        nonlocal best
        if best and cost > best[0]:
            return
        if at == len(turns) and SOUND.match("".join(role[:1] for role, _ in output)):
            found = (cost, edits, "\n".join(f"{role}:{text}" for role, text in output))
            best = min(best, found) if best else found
        if inserts < 4:
            for role in ("user", "assistant"):
                go(at, cost + 2, edits + "I", [*output, (role, "")], inserts + 1)
        if at < len(turns):
            role, text = turns[at]
            go(at + 1, cost + 3, edits + "D", output, inserts)
            if faults[at] != "unusable":
                kept = cost + (faults[at] == "truncated")
                go(at + 1, kept, edits + "K", [*output, (role, text)], inserts)
                for other in ("user", "assistant"):
                    go(at + 1, kept + 2, edits + "R", [*output, (other, text)], inserts)

    go(0, 0, "", [], 0)
    return best


def test_repairs_are_the_cheapest_and_first_in_order(spark):
    rng = random.Random(2)
    talks = [[(rng.choice(["user", "user", "assistant", "system", " "]), rng.choice(["a.", "b?", "c", " ", "d!"])) for _ in range(rng.randint(1, 5))]
             for _ in range(150)]
    rows = [(i, at, role, text, "extra") for i, talk in enumerate(talks) for at, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, talk in enumerate(talks):
        cost, edits, output = cheapest(talk)
        assert (found[i]["cost"], found[i]["audit"], found[i]["repaired_sha256"]) == (cost, edits, hashlib.sha256(output.encode()).hexdigest())


def test_nulls_gaps_large_ids_and_known_conversations(spark):
    big = 2 ** 60
    rows = [(None, None, None, None, None), (None, 3, "user", "Hi.", None), (None, 7, "assistant", "Yes.", None), (big + 1, 1, "user", "One?", None),
            (big + 3, big + 1, "user", "Two?", None), (big + 3, big + 4, "user", "Two?", None)]
    turns = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([(None,), (big + 1,), (big + 3,), (5,), (5,)], "conv_id long")
    found = {r["conv_id"]: tuple(r[1:8]) for r in conversations.repair_conversations(turns, known).collect()}
    assert found == {None: (3, 1, 0, 0, 1, 3, "DKK"), big + 1: (0, 0, 0, 0, 0, 2, "KI"), big + 3: (2, 0, 1, 0, 1, 5, "KDI"), 5: (0,) * 6 + ("",)}
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def test_a_giant_conversation_is_read_back_from_packed_blocks(monkeypatch):
    turns = [(("user", "assistant")[i % 2], f"{i}.") for i in range(3000)]
    turns[1501:1501] = [("assistant", "x.")]
    whole, packed = conversations.Repair(), conversations.Repair()
    for at, turn in enumerate(turns):
        whole.feed(at, *turn, False)
    monkeypatch.setattr(conversations, "BLOCK", 64)
    for at, turn in enumerate(turns):
        packed.feed(at, *turn, False)
    assert len(packed.packed) > 100 and packed.result() == whole.result()
    assert packed.result()[5:7] == (2, "K" * 1502 + "I" + "K" * 1499)
