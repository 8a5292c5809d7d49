"""Repair of conversations whose turns break the order of roles.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Damaged ones are parsed by the LR automaton of that grammar; where a turn does not fit,
the parser follows every way of keeping, reroling, deleting or inserting turns at once.  Its
stacks share their lower parts, and stacks with equal tops are merged into the one with the
lowest cost, or of equal costs the one whose edits come first in the alphabet.

A conversation is read as a stream in the order of its turns: the parser sees two short columns
for each turn, and the texts pass by once when the edits are applied.  So a conversation of any
length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.common import materialise

#: Costs of the edits; a turn that ends in the middle of a sentence costs extra unless deleted.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The automaton of: talk = [system] pairs | nothing; pairs = [pairs] user assistant.
#: 0 start, 1 system read, 2 first user read, 4 and 7 pairs read (without and with system), 5 next user read.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (4, "u"): 5, (7, "u"): 5, (5, "a"): 6}
#: States at the end of a rule, with the number of symbols that the rule takes off the stack.
REDUCE = {3: 2, 6: 3}
GOTO = {0: 4, 1: 7}
ACCEPT = (0, 4, 7)
#: From any stack, two inserted turns or an inserted and a deleted one reach what another can still read.
HOPELESS = 2 * INSERT + DELETE

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

Stack = tuple  # (state, stack below)
Tops = dict[int, tuple[int, str, Stack]]


def pushed(stack: Stack, initial: str) -> Stack | None:
    """The stack after reading a role, or None where the grammar does not allow it."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    if state in REDUCE:
        for _ in range(REDUCE[state]):
            stack = stack[1]
        stack = (GOTO[stack[0]], stack)
    return stack


def _offer(tops: Tops, cost: int, audit: str, stack: Stack | None) -> bool:
    """Merge a stack into those with the same top; tell whether it is the best of them."""
    if stack is None or (stack[0] in tops and tops[stack[0]][:2] <= (cost, audit)):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def with_inserts(tops: Tops) -> Tops:
    """Add the stacks that inserted turns lead to."""
    todo = list(tops.values())
    while todo:
        cost, audit, stack = todo.pop()
        for initial in "ua":
            after = pushed(stack, initial)
            if _offer(tops, cost + INSERT, audit + "I", after):
                todo.append(tops[after[0]])
    return tops


START: Tops = with_inserts({0: (0, "", (0, None))})


def read_turn(tops: Tops, initial: str, fault: str) -> Tops:
    """The stacks after one turn, kept, reroled or deleted, and any turns inserted behind it."""
    after: Tops = {}
    extra = UNFINISHED if fault == "truncated" else 0
    for cost, audit, stack in tops.values():
        _offer(after, cost + DELETE, audit + "D", stack)
        if fault not in ("blank", "duplicate"):
            _offer(after, cost + extra + KEEP, audit + "K", pushed(stack, initial))
            for other in "ua":
                _offer(after, cost + extra + REROLE, audit + "R", pushed(stack, other))
    best = min(cost for cost, _, _ in after.values())
    return with_inserts({state: top for state, top in after.items() if top[0] <= best + HOPELESS})


class Parse:
    """Edits and faults of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.tops, self.done = START, []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.low = self.high = self.last = None
        self.turns = self.illegal = 0

    def read(self, turn: int | None, initial: str, fault: str) -> None:
        if fault:
            self.faults[fault] += 1
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        self.tops = read_turn(self.tops, initial, fault)
        if len(next(iter(self.tops.values()))[1]) > 1000:
            shared = commonprefix([audit for _, audit, _ in self.tops.values()])
            self.done.append(shared)
            self.tops = {state: (cost, audit[len(shared) :], stack) for state, (cost, audit, stack) in self.tops.items()}

    def result(self) -> dict:
        cost, audit = min(self.tops[state][:2] for state in ACCEPT if state in self.tops)
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": "".join(self.done) + audit}


def checked_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text``, a ``print`` of the text and each turn's first ``fault``.

    ``blank``: no visible character; ``duplicate``: role and text came earlier in the
    conversation; ``truncated``: the last visible character ends no sentence; else empty.
    Rows of a conversation lie in one partition, in the order of turns (null first, ties by
    role and text).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("print"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(earlier, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )
    return rows.repartition("conv_id").withColumn("fault", fault)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation, and what is wrong with it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns are not read.
    Returns per conversation: ``gaps`` (turn numbers missing between the first and the last),
    ``blank``, ``duplicate`` and ``truncated`` (turns with that fault), ``illegal`` (neighbours
    whose roles may not follow each other), ``cost`` and ``audit``, one letter for each edit in
    order: K keep, R rerole, D delete, I insert.  Null roles and texts are empty; null turn
    numbers come first and leave no gap; rows without ``conv_id`` are one conversation; an empty
    table gives no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser, now = None, None
        for batch in batches:
            out, rows = [], batch.to_pydict()
            for conv, turn, initial, fault in zip(rows["conv_id"], rows["turn"], rows["initial"], rows["fault"]):
                if parser is None or conv != now:
                    if parser:
                        out.append({"conv_id": now, **parser.result()})
                    parser, now = Parse(), conv
                parser.read(turn, initial, fault)
            schema = pa.schema([batch.schema.field("conv_id"), *[pa.field(name, pa.int64()) for name in COUNTS], pa.field("audit", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema)
        if parser:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, **parser.result()}], schema)

    rows = checked_turns(turns).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "role", "print")
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "print").drop("role", "print")
    return rows.mapInArrow(parse, f"{_key(turns)}, {', '.join(f'{name} bigint' for name in COUNTS)}, audit string")


def _key(turns: DataFrame) -> str:
    return f"conv_id {dict(turns.dtypes)['conv_id']}"


def _edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that the edits leave or insert."""
    following = {"s": "u", "u": "a", "a": "u"}
    due = "u"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[due]
        due = following[role[0]]
        yield edit, role, text


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits in ``plans``: ``conv_id``, ``place`` (from 0), ``edit``, ``role``, ``text``.

    Inserted turns have an empty text.  The rows of a conversation stand in one partition in
    the order of ``place``.
    """

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows = batch.to_pydict()
            yield from zip(rows["conv_id"], rows["audit"], rows["role"], rows["text"])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        opening = next(batches, None)
        if opening is None:
            return
        schema = pa.schema([opening.schema.field("conv_id"), pa.field("place", pa.int64()), *[pa.field(n, pa.string()) for n in ("edit", "role", "text")]])
        rows, out, size = stream(chain([opening], batches)), [], 0
        for conv, audit, _, _ in rows:
            for place, (edit, role, text) in enumerate(_edited(audit, (row[2:] for row in rows))):
                out.append({"conv_id": conv, "place": place, "edit": edit, "role": role, "text": text})
                size += len(text) + 50
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, schema)

    texts = checked_turns(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "text", "print")
    first = plans.select("conv_id", "audit", *[F.lit(None).cast(t).alias(n) for n, t in (("turn", "bigint"), ("role", "string"), ("text", "string"), ("print", "string"))])
    rows = texts.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "print")
    return rows.select("conv_id", "audit", "role", "text").mapInArrow(apply, f"{_key(turns)}, place bigint, edit string, role string, text string")


def text_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines; ``repaired`` as ``repaired_turns`` returns it."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, now = None, None
        for batch in batches:
            out, rows = [], batch.to_pydict()
            for conv, place, role, text in zip(rows["conv_id"], rows["place"], rows["role"], rows["text"]):
                if place == 0:
                    if total:
                        out.append({"conv_id": now, "repaired_sha256": total.hexdigest()})
                    total, now = hashlib.sha256(), conv
                total.update((f"{role}:{text}" if place == 0 else f"\n{role}:{text}").encode("utf-8", "surrogatepass"))
            schema = pa.schema([batch.schema.field("conv_id"), pa.field("repaired_sha256", pa.string())])
            yield pa.RecordBatch.from_pylist(out, schema)
        if total:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "repaired_sha256": total.hexdigest()}], schema)

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, f"{_key(repaired)}, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """What ``plan_repairs`` returns for each conversation, with the digest of its repaired text."""
    plans = materialise(plan_repairs(turns))
    digests = text_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "of")
    report = plans.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    return report.fillna({"repaired_sha256": hashlib.sha256().hexdigest()})
