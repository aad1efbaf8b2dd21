"""Repair of conversations whose turns are blank, repeated, cut off or in the wrong order of roles.

A sound conversation has an optional system turn, then user and assistant in turn, and ends with the
assistant. The cheapest edits that make one are found by dynamic programming over the turns: Keep, Rerole,
Delete and Insert. Turns are dealt out by conversation and sorted; a task reads them as a stream and
carries, from one Arrow batch to the next, the cheapest way to each state with the hash of what it
would output. Of a turn that is past, one byte for each state remains: where its cheapest way came from.
Those bytes are packed away in compressed blocks, so a giant conversation needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from zlib import compress, decompress

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r "
# What has been output so far, and the role that must come next: nothing yet, a system turn, a user turn, an answer.
NOTHING, SYSTEM, USER, ANSWER = range(4)
NEXT = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ANSWER: "user"}
AFTER = {NOTHING: USER, SYSTEM: USER, USER: ANSWER, ANSWER: USER}
# Turns that must be inserted at the end.
MISSING = {NOTHING: 0, SYSTEM: 2, USER: 1, ANSWER: 0}
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1
LETTERS = "DKR"
SOUND_PAIRS = {"su", "ua", "au"}
BLOCK = 1 << 18

RESULT = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def moves(initial: str, unusable: bool, truncated: bool) -> list[tuple[int, int, int, str, str | None]]:
    """All ways past a turn: state before and after, cost, edits (Inserts come first) and the role that it is output with.

    No role stands for a deleted turn, an empty one for the turn's own. More than two inserts at one place never pay.
    """
    found = []
    for start in NEXT:
        state = start
        for inserts in range(3):
            cost, edits = inserts * INSERT_COST, "I" * inserts
            found.append((start, state, cost + DELETE_COST, edits + "D", None))
            if not unusable:
                kept = cost + (TRUNCATED_COST if truncated else 0)
                if initial and initial == NEXT[state][0]:
                    found.append((start, AFTER[state], kept + KEEP_COST, edits + "K", ""))
                elif initial == "s" and state == NOTHING:
                    found.append((start, SYSTEM, kept + KEEP_COST, edits + "K", ""))
                found.append((start, AFTER[state], kept + REROLE_COST, edits + "R", NEXT[state]))
            state = AFTER[state]
    return found


def inserted(state: int, count: int) -> Iterator[str]:
    """The empty turns that ``count`` inserts add after ``state``."""
    for _ in range(count):
        yield f"{NEXT[state]}:"
        state = AFTER[state]


class Repair:
    """The cheapest edits of one conversation, fed turn by turn.

    Of equally cheap edits the first in ASCII order win. Two different ways that have passed the same turns and ended with
    one are never the beginning of each other, so their order stays the same whatever follows; ``ways`` keeps them in that order.
    """

    def __init__(self) -> None:
        self.ways = {NOTHING: (0, sha256())}  # state: cost and hash of the output, least edits first
        self.steps, self.packed = bytearray(), []
        self.gaps, self.last_turn = 0, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.initial = None

    def feed(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        self.see_turn(turn)
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in SOUND_PAIRS:
            self.counts["illegal"] += 1
        self.initial = initial
        order = {state: place for place, state in enumerate(self.ways)}
        best: dict[int, tuple] = {}
        for start, state, cost, edits, output in moves(initial if initial in ("s", "u", "a") else "", fault in ("blank", "duplicate"), fault == "truncated"):
            if start in order:
                way = (self.ways[start][0] + cost, order[start], edits, start, output)
                if state not in best or way[:3] < best[state][:3]:
                    best[state] = way
        ways, step = {}, [0] * 4
        for state in sorted(best, key=lambda s: best[s][1:3]):
            cost, _, edits, start, output = best[state]
            step[state] = start << 4 | edits.count("I") << 2 | LETTERS.index(edits[-1])
            ways[state] = (cost, self.output(start, edits.count("I"), None if output is None else f"{output or role}:{text}"))
        self.ways = ways
        self.steps += bytes(step)
        if len(self.steps) >= BLOCK:
            self.packed.append(compress(self.steps, 1))
            self.steps = bytearray()

    def see_turn(self, turn: int | None) -> None:
        """Turns arrive in order, so whole numbers between neighbours are missing."""
        if turn is not None:
            if self.last_turn is not None and turn > self.last_turn:
                self.gaps += turn - self.last_turn - 1
            self.last_turn = turn

    def output(self, state: int, inserts: int, turn: str | None):
        """The hash after ``state`` with the inserted turns and ``turn`` added."""
        digest, first = self.ways[state][1], state == NOTHING
        added = [*inserted(state, inserts), *([] if turn is None else [turn])]
        if added:
            digest = digest.copy()
            digest.update((("" if first else "\n") + "\n".join(added)).encode("utf-8", "surrogatepass"))
        return digest

    def edits(self, state: int) -> str:
        """The edits that led to ``state``, read backwards from the packed steps."""
        parts = []
        for block in [self.steps, *map(decompress, reversed(self.packed))]:
            letters = bytearray()
            for at in range(len(block) - 4, -1, -4):
                step = block[at + state]
                letters += LETTERS[step & 3].encode() + b"I" * (step >> 2 & 3)
                state = step >> 4
            parts.append(letters[::-1].decode())
        return "".join(reversed(parts))

    def result(self) -> tuple:
        """The report, in the order of ``RESULT`` after the id."""
        cost, _, state = min((cost + MISSING[state] * INSERT_COST, place, state) for place, (state, (cost, _)) in enumerate(self.ways.items()))
        digest = self.output(state, MISSING[state], None).hexdigest()
        return self.gaps, *self.counts.values(), cost, self.edits(state) + "I" * MISSING[state], digest


def repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One report for each conversation of a stream of sorted turns; a conversation may go on in the next frame."""
    columns = [field.split()[0] for field in RESULT.split(", ")]
    current, repair = None, None
    for frame in frames:
        done = []
        for key, turn, role, text, repeated in zip(frame["conv_id"], frame["turn"], frame["role"], frame["text"], frame["repeated"]):
            if repair is None or key != current:
                if repair is not None:
                    done.append((current, *repair.result()))
                current, repair = key, Repair()
            repair.feed(None if turn is None else int(turn), role, text, repeated)
        yield pd.DataFrame(done, columns=columns)
    if repair is not None:
        yield pd.DataFrame([(current, *repair.result())], columns=columns)


def repair_conversations(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are left out. One row per conversation:
    ``gaps`` (numbers missing between its turns), the number of ``blank``, ``duplicate`` and ``truncated`` turns (the first that
    applies), ``illegal`` neighbours, the ``cost`` and the letters of the edits (``audit``) and the hash of the repaired
    turns, written ``role:text`` one per line. A null role or text is a space, a null turn comes first, and turns with one
    number are taken in the order of role and text. A null id is a conversation of its own. Conversations that only
    ``known`` (a table with ``conv_id``) has get a report without faults and edits.
    """
    kind = turns.schema["conv_id"].dataType
    # ids and turns travel as text: beside nulls, pandas would round large whole numbers
    rows = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    seen = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    order = ["conv_id", "turn", "role", "text"]
    # the window finds the turns of a conversation already together, so they are sent once
    streamed = (rows.repartition("conv_id").withColumn("repeated", F.row_number().over(seen) > 1).sortWithinPartitions(*order, "repeated")
                .withColumn("turn", F.col("turn").cast("string")))
    reports = streamed.mapInPandas(repaired, RESULT).withColumn("conv_id", F.col("conv_id").cast(kind))
    if known is None:
        return reports
    every = known.select(F.col("conv_id").alias("_id")).distinct()
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return every.join(reports, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in reports.columns[1:]])
