"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in pairs.  Every row can be kept, deleted or given
another role, and empty turns can be inserted.  The cheapest edits are a
shortest path through states (what the repaired part ends with), one layer
for each row.  An edge's weight is one integer: its high digits are the
cost, and the low digits hold the letters of its edits at a place fixed by
the row.  So the least integer has the least cost, and of equal costs the
edits that come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 2, 3, 2, 1

#: Edits in the order of their letters; 0 is padding.
LETTERS = "\0DIKR"
#: What the repaired part may end with, and the role that follows a state: from nothing, system and assistant a user turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A row's letters: up to two inserted turns and its own edit, of three bits each.
SLOT = 9
#: Rows whose letters a weight holds; what came before is settled but for its order among the states.
BLOCK = 64

WHITE = " \t\n\v\f\r"
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _digits(edits: str) -> int:
    """The edits as a slot's digits, filled with zeros at the end."""
    return sum(LETTERS.index(c) << (SLOT - 3 * (i + 1)) for i, c in enumerate(edits))


@cache
def _edges(initial: str, broken: bool, truncated: bool) -> list[tuple[int, int, int, int, str]]:
    """(from state, to state, cost, digits, edits) of all ways over a row; ``broken`` ones must go."""
    found = []
    for start in NEXT:
        state, cost, edits = start, 0, ""
        for _ in range(3):
            found.append((start, state, cost + DELETE, edits + "D"))
            if not broken:
                found.append((start, NEXT[state], cost + REROLE + CUT_SHORT * truncated, edits + "R"))
                to = SYSTEM if initial == "s" and state == NOTHING else NEXT[state]
                if initial == "?sua"[to]:
                    found.append((start, to, cost + KEEP + CUT_SHORT * truncated, edits + "K"))
            state, cost, edits = NEXT[state], cost + INSERT, edits + "I"
    return [(start, to, cost, _digits(edits), edits) for start, to, cost, edits in found]


#: Ways past the last row: inserted turns until the conversation is sound.
_ENDS = [(start, to, INSERT * len(edits), _digits(edits), edits) for start, to, edits in
         [(NOTHING, NOTHING, ""), (ASSISTANT, ASSISTANT, ""), (USER, ASSISTANT, "I"), (SYSTEM, ASSISTANT, "II")]]


class Repair:
    """The cheapest repairs of the rows read so far, one for each state, and counts of their faults.

    Rows come in order and are not kept: a repair is its weight, its edits and
    the running hash of the repaired text.
    """

    def __init__(self) -> None:
        # For each state: weight, edits so far, hash of the repaired text, whether it has turns.
        self.best = {NOTHING: (0, None, sha256(), False)}
        self.row = 0
        self.seen: set[bytes] = set()
        self.turns: list[int] = []
        self.distinct_turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None:
            self.distinct_turns += not self.turns or self.turns[-1] != turn
            self.turns = [*self.turns[:1], turn]
        body, initial = text.rstrip(WHITE), role[:1] if role[:1] in ("s", "u", "a") else ""
        if self.last is not None:
            self.illegal += self.last + initial not in ("su", "ua", "au")
        self.last = initial
        key = sha256(f"{len(role)}:{role}{text}".encode()).digest()[:16]
        repeated = key in self.seen
        self.seen.add(key)
        broken = not body or repeated
        truncated = not broken and body[-1] not in ".!?"
        self.blank += not body
        self.duplicate += bool(body) and repeated
        self.truncated += truncated
        self._step(_edges(initial, broken, truncated), role, text)

    def _step(self, edges: list[tuple], role: str = "", text: str = "") -> None:
        if self.row and self.row % BLOCK == 0:
            self._settle()
        shift, high = SLOT * (BLOCK - 1 - self.row % BLOCK), SLOT * BLOCK + 3
        chosen: dict[int, tuple] = {}
        for start, to, cost, digits, edits in edges:
            if start in self.best:
                weight = self.best[start][0] + (cost << high) + (digits << shift)
                if to not in chosen or weight < chosen[to][0]:
                    chosen[to] = weight, start, edits
        best = {}
        for to, (weight, start, edits) in chosen.items():
            _, before, digest, started = self.best[start]
            state, written = start, []
            for edit in edits:
                if edit != "D":
                    state = NEXT[state] if edit != "K" else to
                    written.append(f"{role if edit == 'K' else ROLES[state]}:{'' if edit == 'I' else text}")
            if written:
                digest = digest.copy()
                digest.update(("\n" * started + "\n".join(written)).encode())
            best[to] = weight, (before, edits), digest, started or bool(written)
        self.best = best
        self.row += 1

    def _settle(self) -> None:
        """Replace the letters of a full block by their rank among the states' edits."""
        high = SLOT * BLOCK + 3
        ranks = {low: i for i, low in enumerate(sorted(b[0] & ((1 << high) - 1) for b in self.best.values()))}
        self.best = {state: (weight >> high << high | ranks[weight & ((1 << high) - 1)] << SLOT * BLOCK, *rest) for state, (weight, *rest) in self.best.items()}

    def finish(self) -> tuple:
        """The values of ``PLAN``."""
        self._step(_ENDS)
        weight, link, digest, _ = min(self.best.values(), key=lambda b: b[0])
        edits = []
        while link:
            link, edit = link
            edits.append(edit)
        gaps = self.turns[-1] - self.turns[0] + 1 - self.distinct_turns if self.turns else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, weight >> SLOT * BLOCK + 3, "".join(reversed(edits)), digest.hexdigest()


def _order() -> tuple:
    return F.col("turn").asc_nulls_first(), "role", "text"


def _ordered(rows: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation in ``rows`` (conv_id, turn, role, text): conv_id and the columns of ``PLAN``.

    Rows count in the order of turn (null first), role and text.  The counts
    are of the rows as given: ``gaps`` of missing turn numbers, each row's
    first fault (blank; an equal role and text before it; no closing mark),
    and neighbours whose roles may not follow each other.  ``audit`` has a
    letter for each edit: Keep, Rerole, Delete or Insert.  Blank and repeated
    rows are always deleted.

    A null role or text is one space, rows without conv_id are one
    conversation, other columns are ignored, and an empty table gives no
    rows.  Rows are streamed through the task that sorts them.  Of the
    conversation being read it holds a hash and the edits of each row, and no
    texts.
    """
    source = _ordered(rows)
    schema = source.select("conv_id").schema
    for column in PLAN.split(", "):
        schema = schema.add(*column.split())
    kinds = [pa.int64()] * 6 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, found, key_type = None, None, [], pa.null()
        table = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), [key_type, *kinds])], names=schema.names)
        for batch in batches:
            key_type = batch.column(0).type
            for key, turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or key != current:
                    if repair:
                        found.append((current, *repair.finish()))
                    current, repair = key, Repair()
                repair.add(turn, role, text)
            if len(found) >= 1000:
                yield table()
                found = []
        if repair:
            found.append((current, *repair.finish()))
        if found:
            yield table()

    return source.repartition("conv_id").sortWithinPartitions("conv_id", *_order()).mapInArrow(run, schema)


def apply_repairs(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text, edit), turns numbered from 0.

    ``plans`` is what ``plan_repairs`` found for the same ``rows``.  Deleted
    rows are gone, so a conversation may have none left.
    """
    whole = Window.partitionBy("conv_id")
    numbered = _ordered(rows).withColumn("place", F.row_number().over(whole.orderBy(*_order())) - 1)
    # The letters of one row: those of turns inserted before it and its own, or those after the last row.
    by_row = F.regexp_extract_all("audit", F.lit("I*[DKR]|I+$"), 0)
    edits = plans.select(F.col("conv_id").alias("id"), F.posexplode(by_row).alias("at", "edits"))
    placed = edits.join(numbered, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("at") == F.col("place")), "left")
    letters = F.filter(F.split("edits", ""), lambda c: c.isin("K", "R", "I"))
    turns = placed.select(F.col("id").alias("conv_id"), "at", "role", "text", F.posexplode(letters).alias("nth", "edit"))
    turns = turns.withColumn("turn", F.row_number().over(whole.orderBy("at", "nth")) - 1)
    opens = (F.col("turn") == 0) & (F.col("edit") == "K") & F.col("role").startswith("s")
    number = F.col("turn") - F.max(opens.cast("int")).over(whole)
    role = F.when(F.col("edit") == "K", F.col("role")).when(number % 2 == 0, ROLES[USER]).otherwise(ROLES[ASSISTANT])
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), "edit")
