"""Repair of conversation structure by the cheapest edits, planned block by block."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from renalwatch.llm.groups import joined_per_key
from renalwatch.llm.lineage import stored

#: What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What an inserted or reroled turn adds to each of these.
NEXT = (USER, USER, ASSISTANT, USER)
INSERT, DELETE, REROLE, TRUNCATED = 5, 2, 1, 5
#: Rows of a block at least; longer tables take about the square root of their rows.
LEAST_BLOCK = 1024
_NEVER = 1 << 50
_SPACE = "' \\t\\n\\u000b\\u000c\\r'"


def _moves(role: str, fault: str) -> list[list[tuple[str, int, int]]]:
    """Edits of a turn as (letter, cost, what the conversation ends with then), for each end so far."""
    keeps = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
    moves = [[("D", DELETE, end)] for end in range(4)]
    if fault in ".t":
        more = TRUNCATED if fault == "t" else 0
        for end in range(4):
            if end in keeps.get(role, {}):
                moves[end].append(("K", more, keeps[role][end]))
            moves[end].append(("R", REROLE + more, NEXT[end]))
    return moves


MOVES = {role + fault: _moves(role, fault) for role in "sua-" for fault in ".tbd"}


def _with_inserts(cost: list[int]) -> list[int]:
    return [min(cost[e], INSERT + cost[NEXT[e]], 2 * INSERT + cost[NEXT[NEXT[e]]]) for e in range(4)]


#: Cost of closing a conversation behind its last turn: it may end before anything or after an assistant.
CLOSING = _with_inserts([0, _NEVER, _NEVER, 0])


def _backward(turns: str, after: list[int]) -> Iterator[list[int]]:
    """Cost from in front of each turn to the end, last turn first; ``after`` is the cost behind them."""
    for at in range(len(turns) - 2, -1, -2):
        after = _with_inserts([min(cost + after[end] for _, cost, end in moves) for moves in MOVES[turns[at : at + 2]]])
        yield after


def _crossing(turns: str) -> list[int]:
    """Cheapest way through a block for every end it is entered and left with."""
    left_with = []
    for end in range(4):
        cost = [0 if e == end else _NEVER for e in range(4)]
        for cost in _backward(turns, cost):
            pass
        left_with.append(cost)
    return [left_with[out][into] for into in range(4) for out in range(4)]


def _walk(turns: str, costs: list[list[int]], end: int, closes: bool) -> dict:
    """The cheapest edits through a block, of equal ones the first by letter at each step.

    ``costs`` are those in front of each turn and behind the last.
    """
    edits, roles = [], []
    for at, cost in enumerate(costs[:-1]):
        letter = "I"
        while letter == "I":
            steps = [(m[0], m[2]) for m in MOVES[turns[2 * at : 2 * at + 2]][end] if m[1] + costs[at + 1][m[2]] == cost[end]]
            if INSERT + cost[NEXT[end]] == cost[end]:
                steps.append(("I", NEXT[end]))
            letter, end = min(steps)
            edits.append(letter)
            roles.append({"K": "=", "D": "-"}.get(letter, "--ua"[end]))
    while closes and end in (SYSTEM, USER):
        end = NEXT[end]
        edits.append("I")
        roles.append("--ua"[end])
    return {"edits": "".join(edits), "roles": "".join(roles), "end": end}


def _rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """Apply a function to the rows of each partition, one after another."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for row in function(row for batch in batches for row in batch.to_pylist()):
            waiting.append(row)
            size += 1000 + 10 * len(row.get("turns", ""))
            if size > 1 << 24:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting, size = [], 0
        yield pa.RecordBatch.from_pylist(waiting, schema)

    return df.mapInArrow(apply, from_arrow_schema(schema))


_BLOCK = pa.schema([("conv_id", pa.int64()), ("block", pa.int64()), ("first_at", pa.int64()), ("turns", pa.string())])
_CROSSED = _BLOCK.append(pa.field("crossing", pa.list_(pa.int64())))
_COSTED = _BLOCK.append(pa.field("after", pa.list_(pa.int64()))).append(pa.field("closes", pa.bool_()))
_WAY = pa.struct([("edits", pa.string()), ("roles", pa.string()), ("end", pa.int64()), ("cost", pa.int64())])
_WALKED = _BLOCK.append(pa.field("ways", pa.list_(_WAY)))
_PLANNED = pa.schema([*_BLOCK, *_WAY, ("first_edit", pa.int64()), ("illegal", pa.int64())])
_EDIT = pa.schema([("conv_id", pa.int64()), ("n", pa.int64()), ("edit", pa.string()), ("new_role", pa.string()), ("at", pa.int64())])


def _cross(blocks: Iterator[dict]) -> Iterator[dict]:
    for block in blocks:
        yield block | {"crossing": _crossing(block["turns"])}


def _checkpoints(blocks: Iterator[dict]) -> Iterator[dict]:
    """The cost vector behind each block; the blocks of a conversation come last one first."""
    conversation, after = object(), CLOSING
    for block in blocks:
        closes = block["conv_id"] != conversation
        if closes:
            conversation, after = block["conv_id"], CLOSING
        crossing = block.pop("crossing")
        yield block | {"after": after, "closes": closes}
        after = [min(crossing[4 * into + out] + after[out] for out in range(4)) for into in range(4)]


def _ways(blocks: Iterator[dict]) -> Iterator[dict]:
    """Recompute each block from its checkpoint and walk it from every end it may be entered with."""
    for block in blocks:
        after, closes = block.pop("after"), block.pop("closes")
        costs = [after, *_backward(block["turns"], after)][::-1]
        yield block | {"ways": [_walk(block["turns"], costs, end, closes) | {"cost": costs[0][end]} for end in range(4)]}


def _choose(blocks: Iterator[dict]) -> Iterator[dict]:
    """Follow each conversation from its start, taking the way that fits the end reached."""
    conversation, end, first_edit, before = object(), START, 0, ""
    for block in blocks:
        if block["conv_id"] != conversation:
            conversation, end, first_edit, before = block["conv_id"], START, 0, ""
        way = block.pop("ways")[end]
        roles = before + block["turns"][::2]
        illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        yield block | way | {"first_edit": first_edit, "illegal": illegal}
        end, first_edit, before = way["end"], first_edit + len(way["edits"]), roles[-1]


def _single_edits(blocks: Iterator[dict]) -> Iterator[dict]:
    for block in blocks:
        at = block["first_at"]
        for n, (edit, role) in enumerate(zip(block["edits"], block["roles"])):
            new_role = {"u": "user", "a": "assistant"}.get(role)
            yield {"conv_id": block["conv_id"], "n": block["first_edit"] + n, "edit": edit, "new_role": new_role, "at": None if edit == "I" else at}
            at += edit != "I"


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their place ``at`` in one order of the whole table.

    Ranges of that order go to the tasks, so one conversation may span many.
    """
    rows = stored(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text", F.monotonically_increasing_id().alias("row")))
    order = ["conv_id", "turn", "role", "text", "row"]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ranged.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("at")))


def _blocks(ordered: DataFrame) -> DataFrame:
    """Consecutive turns of a conversation as text, two letters each: the role's initial and the fault."""
    marked = ordered.select(
        "conv_id",
        "at",
        F.expr("if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), '-')").alias("role"),
        F.expr(f"right(trim(trailing {_SPACE} from coalesce(text, '')), 1)").alias("last"),
        F.expr("sha2(to_json(struct(conv_id, role, text)), 256)").alias("said"),
    )
    again = marked.groupBy("said").agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1")
    repeats = joined_per_key(marked.select("said", "at"), again, "said").where("at > first_at").select("at", F.lit(True).alias("repeated"))
    fault = "case when last = '' then 'b' when repeated then 'd' when last not in ('.', '!', '?') then 't' else '.' end"
    size = max(int(ordered.count() ** 0.5), LEAST_BLOCK)
    return (
        marked.join(repeats, "at", "left")
        .groupBy("conv_id", F.expr(f"at div {size}").alias("block"))
        .agg(F.min("at").alias("first_at"), F.expr(f"array_sort(collect_list(struct(at, concat(role, {fault}) as turn)))").alias("turns"))
        .withColumn("turns", F.expr("array_join(turns.turn, '')"))
    )


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits that give each conversation a sound structure, and a report per conversation.

    Sound are no turns at all, or an optional system turn and then user and
    assistant in turn, ending with the assistant; the initial of a role
    counts. Keeping a turn costs 0, giving it the role due 1, deleting it 2
    and inserting an empty one 5. Blank turns, and those whose role and text
    the conversation had before, must go; a turn that stays although its text
    breaks off (ends with none of ``.!?``) costs 5 more. Of equally cheap edits
    the first in the order delete, insert, keep, rerole counts at each step.

    The first result has a row per edit: ``conv_id``, its number ``n`` from 0,
    ``edit`` (D, I, K or R), ``role`` and ``text`` as repaired and the ``turn``
    it came from. The second has ``conv_id``, ``gaps`` (turn numbers missing),
    ``blank``, ``duplicate``, ``truncated`` (the first that applies to a turn),
    ``illegal`` (neighbouring roles that can't follow each other), ``cost`` and
    ``audit``, all edits as one string.

    Turns stand in order of ``turn``, NULL first, equal ones by role and
    text. A NULL text is blank, a NULL role fits nothing, and turns with a
    NULL ``conv_id`` form one conversation. An empty table gives no rows; other
    columns are ignored.

    Costs are kept only behind blocks of about the square root of all turns;
    each block is worked out again from there. A conversation of any length
    is thus dealt to many tasks, and one task only passes over its blocks.
    """
    ordered = _in_order(turns)
    crossed = _rows(_blocks(ordered), _cross, _CROSSED)
    costed = _rows(crossed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("block")), _checkpoints, _COSTED)
    walked = _rows(costed.repartition("conv_id", "block"), _ways, _WALKED)
    planned = stored(_rows(walked.repartition("conv_id").sortWithinPartitions("conv_id", "block"), _choose, _PLANNED))

    edits = _rows(planned, _single_edits, _EDIT)
    edited = edits.join(ordered.drop("conv_id"), "at", "left").select(
        "conv_id",
        "n",
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.expr("if(edit = 'I', '', text)").alias("text"),
        "turn",
    )

    def faults(kind: str) -> str:
        return f"cast(sum(length(turns) - length(replace(turns, '{kind}', ''))) as long)"

    numbers = ordered.groupBy("conv_id").agg(
        F.expr("coalesce(max(turn) - min(turn) + 1 - count(distinct turn), 0)").cast("long").alias("gaps")
    )
    report = (
        planned.groupBy(F.col("conv_id").alias("id"))
        .agg(
            F.expr(faults("b")).alias("blank"),
            F.expr(faults("d")).alias("duplicate"),
            F.expr(faults("t")).alias("truncated"),
            F.sum("illegal").alias("illegal"),
            F.max("cost").alias("cost"),
            F.expr("array_join(array_sort(collect_list(struct(block, edits))).edits, '')").alias("audit"),
        )
        .join(numbers, F.expr("id <=> conv_id"))
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )
    return edited, report
