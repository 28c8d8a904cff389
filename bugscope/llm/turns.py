"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

The cheapest edits lead to an optional system turn and then user and assistant in turn.
Their costs are a vector over the places in that pattern. Up to a constant there are few
such vectors, so what a block of rows does to each of them is computed once, for every
possible block (the method of Four Russians). A conversation is then read block by block
from its end by lookups alone. For the edits themselves blocks are expanded again from the
front, each backward from the vector at its end; so of equally cheap edits the first in
letter order is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugscope.llm.components import stored

#: Costs of the edits, and of leaving a text as it is that was cut off.
RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Rows of a block.
BLOCK = 4
#: Rows whose codes are gathered first; those of a conversation are gathered from such pieces.
PIECE_BITS = 10
#: Faults of a row, in the order in which they count.
FAULTS = ("none", "truncated", "blank", "duplicate")
#: Initials of the roles that the pattern knows; other roles come last.
INITIALS = "sua"

# Places in the pattern: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_NEXT = (2, 2, 3, 2)  # place after another user or assistant turn, whichever is due
_KEPT = ({0: 1}, {0: 2, 1: 2, 3: 2}, {2: 3}, {})  # place after a kept row, by its role and the place before
_AT_END = (0, 2 * INSERT, INSERT, 0)
_SYMBOLS = 2 * (len(INITIALS) + 1) + 1  # role, cut off or not; the last is a row that has to go


def _symbol(code: np.ndarray) -> np.ndarray:
    """Symbols of rows coded as 4 times the number of their role's initial and the number of their fault."""
    return np.where(code % 4 >= 2, _SYMBOLS - 1, code // 4 * 2 + code % 4 % 2)


def _edits(symbol: int, place: int) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a row, with their costs and next places; U and A give it another role."""
    yield "D", DELETE, place
    if symbol < _SYMBOLS - 1:
        role, more = symbol // 2, symbol % 2 * CUT_OFF
        if place in _KEPT[role]:
            yield "K", more, _KEPT[role][place]
        yield "A" if place == 2 else "U", more + RENAME, _NEXT[place]


def _costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of the rest from each place, from those after a row."""
    costs = [min(cost + after[to] for _, cost, to in _edits(symbol, place)) for place in range(4)]
    for place in (2, 3, 2, 0, 1):  # turns may be inserted before the row
        costs[place] = min(costs[place], INSERT + costs[_NEXT[place]])
    return tuple(costs)


def _trace(symbol: int, after: tuple[int, ...], place: int) -> tuple[str, int]:
    """Cheapest edits up to and with one row, the first in letter order (D, I, K, R), and the next place."""
    before, inserted = _costs_before(symbol, after), ""
    while True:
        cheapest = {edit: to for edit, cost, to in _edits(symbol, place) if cost + after[to] == before[place]}
        if "D" in cheapest:
            return f"{inserted}D", cheapest["D"]
        if INSERT + before[_NEXT[place]] == before[place]:
            inserted += "a" if place == 2 else "u"
            place = _NEXT[place]
        else:
            edit = min(cheapest, key="KUA".index)
            return inserted + edit, cheapest[edit]


class BlockTables(NamedTuple):
    """Numbered cost vectors, and what single rows and whole blocks make of each: the vector before them and the cost added."""

    vectors: list[tuple[int, ...]]
    row: np.ndarray
    block: np.ndarray
    block_cost: np.ndarray
    edits: list[list[list[tuple[str, int]]]]  # by vector, symbol and place


@cache
def block_tables() -> BlockTables:
    """Tables for all vectors that the end of a conversation leads to."""
    vectors, number, rows, costs = [_AT_END], {_AT_END: 0}, [], []
    for vector in vectors:  # grows
        found = [_costs_before(symbol, vector) for symbol in range(_SYMBOLS)]
        for x in found:
            normal = tuple(c - min(x) for c in x)
            if normal not in number:
                number[normal] = len(vectors)
                vectors.append(normal)
        rows.append([number[tuple(c - min(x) for c in x)] for x in found])
        costs.append([min(x) for x in found])
    row, cost = np.array(rows), np.array(costs)
    block, total = np.arange(len(vectors))[:, None], np.zeros((len(vectors), 1), dtype=np.int64)
    for _ in range(BLOCK):  # another row in front: its symbol leads the block's number
        block, total = (
            np.concatenate([row[block, s] for s in range(_SYMBOLS)], axis=1),
            np.concatenate([total + cost[block, s] for s in range(_SYMBOLS)], axis=1),
        )
    edits = [[[_trace(s, v, place) for place in range(4)] for s in range(_SYMBOLS)] for v in vectors]
    return BlockTables(vectors, row, block, total, edits)


def cheapest_edits(codes: np.ndarray) -> tuple[int, list[str], str]:
    """Cost of the cheapest repair, the edits at each row and the turns to add at the end.

    Edits are K (keep), D (delete), U and A (make it the user's or the assistant's turn), with
    u or a before them for an inserted turn. ``codes`` is as for ``_symbol``.
    """
    tables, symbols = block_tables(), _symbol(codes)
    # Rows in front that fill no block take part as blocks that begin with rows to delete.
    padded = np.concatenate([np.full(-len(symbols) % BLOCK, _SYMBOLS - 1), symbols]).reshape(-1, BLOCK)
    numbers = (padded @ _SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()
    at, cost, ends = 0, 0, []
    for number in reversed(numbers):
        ends.append(at)
        at, cost = int(tables.block[at, number]), cost + int(tables.block_cost[at, number])
    place, found = 0, []
    for rows, after in zip(padded.tolist(), reversed(ends)):
        inside = [after]
        for symbol in rows[:0:-1]:
            inside.append(int(tables.row[inside[-1], symbol]))
        for symbol, after_row in zip(rows, reversed(inside)):
            edit, place = tables.edits[after_row][symbol][place]
            found.append(edit)
    spare = len(found) - len(symbols)
    return cost + tables.vectors[at][0] - spare * DELETE, found[spare:], {1: "ua", 2: "a"}.get(place, "")


class Repair(NamedTuple):
    """One row for each conversation, and all turns as they are after the repair."""

    audits: DataFrame
    turns: DataFrame


def _placed(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, which numbers the rows of a conversation in order and without gaps within a task's output."""
    text = F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(64)), "digest"]
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(dealt.withColumn("at", F.monotonically_increasing_id()), "turns")


def _coded(placed: DataFrame) -> DataFrame:
    """conv_id, at and code, a letter that stands for the role's initial and the first fault of each turn."""
    end = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    known = F.array(*map(F.lit, INITIALS))
    initial = F.array_position(known, F.left("role", F.lit(1))) - 1
    light = placed.select(
        "conv_id", "at", "role", "digest",
        F.pmod(initial, F.lit(len(INITIALS) + 1)).alias("initial"),  # unknown roles come last
        (end == "").alias("blank"),
        F.right(end, F.lit(1)).isin(".", "!", "?").alias("whole"),
    )
    first = light.where("not blank").groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), FAULTS.index("blank")).when(F.col("first").isNull(), FAULTS.index("duplicate")).when(~F.col("whole"), FAULTS.index("truncated")).otherwise(0)
    return light.join(first, "at", "left").select("conv_id", "at", F.char(F.col("initial") * 4 + fault + ord("A")).alias("code"))


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts, costs and edits of whole conversations from the codes of their pieces."""
    fault = [{chr(ord("A") + 4 * role + kind) for role in range(4)} for kind in range(4)]
    legal = {(a, b) for x, y in ("su", "ua", "au") for a in _letters(x) for b in _letters(y)}
    letters = str.maketrans("uaUA", "IIRR")
    for batch in batches:
        rows = []
        for conv, pieces in zip(batch.column("conv_id").to_pylist(), batch.column("pieces").to_pylist()):
            codes = "".join(p["codes"] for p in pieces)
            cost, edits, tail = cheapest_edits(np.frombuffer(codes.encode(), dtype=np.uint8).astype(np.int64) - ord("A"))
            # Four characters for each row: an inserted turn, the row's edit, and turns added after the last row.
            cells = [edit.rjust(2, ".") + ".." for edit in edits]
            cells[-1] = cells[-1][:2] + tail.ljust(2, ".")
            ends = list(accumulate(len(p["codes"]) for p in pieces))
            counts = {name: sum(map(codes.count, fault[kind])) for kind, name in enumerate(FAULTS) if kind}
            illegal = sum(pair not in legal for pair in zip(codes, codes[1:]))
            steps = [{"first": p["first"], "edits": "".join(cells[end - len(p["codes"]) : end])} for p, end in zip(pieces, ends)]
            rows.append({"conv_id": conv, **counts, "illegal": illegal, "cost": cost, "audit": ("".join(edits) + tail).translate(letters), "steps": steps})
        yield pa.RecordBatch.from_pylist(rows, schema=_AUDIT)


def _letters(initial: str) -> str:
    """Codes of all rows whose role has this initial."""
    return "".join(chr(ord("A") + 4 * INITIALS.index(initial) + kind) for kind in range(4))


_AUDIT = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("steps", pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())]))),
])


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of all conversations and repair each with the cheapest edits.

    ``turns`` has conv_id long, turn long, role and text; a null role or text counts as
    empty, rows without a conv_id are left out, as are other columns. Rows are taken by turn,
    nulls first, those of the same turn by role and text. The first fault of a row counts:
    blank (no text but blanks), duplicate (role and text were there before), truncated (the text doesn't end in ``.``, ``!`` or ``?``). Blank and duplicate rows
    have to go.

    ``audits`` has conv_id, gaps (turn numbers that are missing between the first and the
    last), the numbers of faults, illegal (neighbours that can't follow each other), cost and
    audit (K keep, R give another role, D delete, I insert; the first in letter order of
    equally cheap ones). ``turns`` has conv_id, at and part (their order), role and text. No
    conversation's text is gathered; its codes are, a byte for each row, like its audit.
    """
    placed = _placed(turns)
    piece = F.shiftright("at", PIECE_BITS).alias("piece")
    in_order = F.array_sort(F.collect_list(F.struct("at", "code")))
    pieces = _coded(placed).groupBy("conv_id", piece).agg(F.min("at").alias("first"), F.array_join(F.transform(in_order, lambda x: x["code"]), "").alias("codes"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes"))).alias("pieces"))
    schema = "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, steps array<struct<first: long, edits: string>>"
    found = stored(whole.mapInArrow(_audited, schema), "audits")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    audits = found.drop("steps").join(placed.groupBy("conv_id").agg(gaps.alias("gaps")), "conv_id")

    steps = found.select("conv_id", F.explode("steps").alias("step")).select("conv_id", "step.*").withColumn("piece", F.shiftright("first", PIECE_BITS))
    edited = placed.withColumn("piece", piece).join(steps, ["conv_id", "piece"])
    edit = lambda part: F.substring(F.col("edits"), (F.col("at") - F.col("first")).cast("int") * 4 + part, F.lit(1))
    parts = F.filter(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.struct(i.alias("part"), edit(i).alias("edit"))), lambda x: ~x["edit"].isin(".", "D"))
    rows = edited.select("conv_id", "at", "role", "text", F.explode(parts).alias("p")).select("*", "p.*")
    role = F.when(F.upper("edit") == "U", "user").when(F.upper("edit") == "A", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text"))
    return Repair(audits, rows.select("conv_id", "at", "part", role.alias("role"), text.alias("text")))


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines.

    One digest has to read its lines in order, so a conversation passes through one task,
    which holds only a batch of it at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, sha, done = None, hashlib.sha256(), []
        rows = lambda: pa.RecordBatch.from_arrays([pa.array([conv for conv, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())], names=["conv_id", "repaired_sha256"])
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv == current:
                    sha.update(b"\n")
                else:
                    if current is not None:
                        done.append((current, sha.hexdigest()))
                    current, sha = conv, hashlib.sha256()
                sha.update(f"{role}:{text}".encode())
            yield rows()
            done.clear()
        if current is not None:
            done.append((current, sha.hexdigest()))
            yield rows()

    dealt = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "part")
    return dealt.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def conversation_audits(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Audit and digest of every conversation whose conv_id is in ``ids``, also of those without any row in ``turns``."""
    repair = repair_conversations(turns)
    every = ids.select("conv_id").where("conv_id is not null").distinct()
    found = every.join(repair.audits, "conv_id", "left").join(text_digests(repair.turns), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
