"""Broken chat logs, repaired by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing at all. Every turn of a log becomes one symbol for its role and
its fault. What a symbol can do to a conversation is a small table of costs from state to
state (a min-plus transfer matrix), and such tables can be multiplied. Pairs of symbols
that are frequent in the whole corpus are replaced by new symbols, again and again
(Re-Pair); the table of a new symbol is worked out once, from those of its two parts, and
serves every conversation that contains it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisio.llm.common import Memo, stored

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# The turn that may be put into a conversation in each state.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
ENDS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
INSERT, REROLE, DELETE, CUT_OFF = 3, 3, 4, 3
FIRST_RULE = 0xE000

Rope = str | tuple


class Transfer(NamedTuple):
    """The cheapest way from state to state, by ``(state, state)``.

    ``ropes`` hold the edits as nested pairs of shared parts. ``ranks`` order the ropes that
    leave one state as text. No such rope begins with another (each ends with the edit of the
    same turn), so ropes put together are ordered by their first parts that differ, and none
    is ever spelled out to be compared.
    """

    costs: dict[tuple[int, int], int]
    ropes: dict[tuple[int, int], Rope]
    ranks: dict[tuple[int, int], int]


def one_turn(symbol: str) -> Transfer:
    """What can be done about one turn: edits K(eep), R(erole), D(elete), after I(nserts)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(start: int, end: int, cost: int, edits: str) -> None:
        best[start, end] = min(best.get((start, end), (cost, edits)), (cost, edits))

    for start in STATES:
        state = start
        for inserts in range(3):
            before, edits = INSERT * inserts, "I" * inserts
            offer(start, state, before + DELETE, edits + "D")
            if symbol != "x":
                cost = before + CUT_OFF * symbol.isupper()
                offer(start, NEXT[state], cost + REROLE, edits + "R")
                if symbol.lower() == "s" and state == START:
                    offer(start, SYSTEM, cost, edits + "K")
                if symbol.lower() == {USER: "u", ASSISTANT: "a"}[NEXT[state]]:
                    offer(start, NEXT[state], cost, edits + "K")
            state = NEXT[state]
    ordered = {key: n for n, key in enumerate(sorted(best, key=lambda key: best[key][1]))}
    return Transfer({k: c for k, (c, _) in best.items()}, {k: e for k, (_, e) in best.items()}, ordered)


def one_after_another(first: Transfer, second: Transfer, starts: range = STATES) -> Transfer:
    """The min-plus product: the cheapest way through both, the least in text among equals."""
    costs, ropes, ranks = {}, {}, {}
    for start in starts:
        found = {}
        for middle in STATES:
            if (start, middle) not in first.costs:
                continue
            for end in STATES:
                if (middle, end) in second.costs:
                    cost = first.costs[start, middle] + second.costs[middle, end]
                    offer = (cost, first.ranks[start, middle], second.ranks[middle, end], middle)
                    found[end] = min(found.get(end, offer), offer)
        for n, end in enumerate(sorted(found, key=lambda end: found[end][1:3])):
            cost, _, _, middle = found[end]
            costs[start, end] = cost
            ropes[start, end] = (first.ropes[start, middle], second.ropes[middle, end])
            ranks[start, end] = n
    return Transfer(costs, ropes, ranks)


def spelled(rope: Rope) -> str:
    parts, open_ends = [], [rope]
    while open_ends:
        part = open_ends.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ends += reversed(part)
    return "".join(parts)


def compress(symbols: str, rules: list[str]) -> str:
    """``symbols`` with every pair that has a rule replaced by the rule's own symbol."""
    for n, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + n))
    return symbols


def transfers(rules: list[str]) -> dict[str, Transfer]:
    """The transfer matrix of every symbol, those of the rules from the bottom up."""
    known = {symbol: one_turn(symbol) for symbol in "xsuaoSUAO"}
    for n, (first, second) in enumerate(rules):
        known[chr(FIRST_RULE + n)] = one_after_another(known[first], known[second])
    return known


def cheapest_edits(symbols: str, known: dict[str, Transfer]) -> tuple[int, str]:
    """Cost and edits of the best repair of a compressed sequence."""
    so_far = Transfer({(START, START): 0}, {(START, START): ""}, {(START, START): 0})
    for symbol in symbols:
        so_far = one_after_another(so_far, known[symbol], range(1))
    cost, _, end = min(
        (so_far.costs[START, end] + INSERT * len(ENDS[end]), so_far.ranks[START, end], end)
        for end in STATES
        if (START, end) in so_far.costs
    )
    return cost, spelled(so_far.ropes[START, end]) + ENDS[end]


def frequent_pairs(logs: DataFrame, rounds: int = 8, least: int = 2) -> list[str]:
    """The pairs of symbols that get a rule, in the order in which they are replaced.

    Every round counts the neighbours in all compressed sequences and takes the most
    frequent pairs. Pairs taken together share no symbol, so that none changes the count of
    another. The driver receives at most one count for each two symbols in use.
    """
    rules: list[str] = []

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for symbols, times in Counter(batch.column(0).to_pylist()).items():
                short = compress(symbols, rules)
                pairs = Counter(map(add, short, short[1:]))
                for pair, n in pairs.items():
                    found[pair] += times * (short.count(pair) if pair[0] == pair[1] else n)
        yield pa.record_batch({"pair": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})

    for _ in range(rounds):
        counts = logs.select("symbols").mapInArrow(count_pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        taken: set[str] = set()
        chosen = []
        for pair, _ in sorted(counts.filter(F.col("n") >= least).collect(), key=lambda row: (-row.n, row.pair)):
            if taken.isdisjoint(pair):
                taken.update(pair)
                chosen.append(pair)
        if not chosen:
            break
        rules = rules + chosen
    return rules


def _turns(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )


ORDER = ["conv_id", "turn", "role", "digest"]


def _symbol(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(role)).otherwise(role)


def find_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, digest, fault, symbol`` of every turn, sorted by conversation within partitions.

    ``fault`` is the first of: blank (nothing but white space), duplicate (role and text came
    earlier in the conversation), truncated (the text does not end with a full stop, exclamation
    or question mark), else null. Texts themselves stay behind; their digests stand for them.
    """
    last = F.substring(F.rtrim(F.translate("text", "\t\n\v\f\r", "     ")), -1, 1)
    narrow = _turns(turns).withColumns({"last": last}).drop("text").repartition("conv_id")
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.expr("row_number() OVER (PARTITION BY conv_id, role, digest ORDER BY turn)") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    marked = narrow.withColumn("fault", fault)
    return marked.select(*ORDER, "fault", _symbol(F.col("fault")).alias("symbol")).sortWithinPartitions(*ORDER)


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("symbols", pa.string())])
    done, current = [], None
    for batch in batches:
        columns = (batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "fault", "symbol"))
        for conv, turn, role, fault, symbol in zip(*columns, strict=True):
            if current is None or current["conv_id"] != conv:
                current = {"conv_id": conv, **dict.fromkeys(COUNTS, 0), "symbols": []}
                before = last_turn = None
                done.append(current)
            elif before + role[:1] not in ("su", "ua", "au"):
                current["illegal"] += 1
            if fault:
                current[fault] += 1
            if turn is not None and last_turn is not None and turn > last_turn:
                current["gaps"] += turn - last_turn - 1
            before, last_turn = role[:1], turn
            current["symbols"].append(symbol)
        if done:
            current["symbols"] = ["".join(current["symbols"])]
            yield _logs(done[:-1], schema)
            del done[:-1]
    if done:
        yield _logs(done, schema)


def _logs(done: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([log | {"symbols": "".join(log["symbols"])} for log in done], schema=schema)


def plan_repairs(turns: DataFrame, rounds: int = 8) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    are taken by ``turn``, nulls first, ties by role and then by a digest of the text. Null
    roles and texts count as empty, null ids as one conversation.

    Returned are ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` as in :func:`find_faults`; ``illegal`` (neighbours
    whose roles cannot follow each other); ``cost``; and ``audit``, a letter for every edit in
    order: K(eep) is free, R(erole to user or assistant) and I(nsert an empty turn) cost 3,
    D(elete) costs 4. Blank and repeated turns must go, truncated ones cost 3 more unless they
    do. Of equally cheap repairs, the audit that comes first in ASCII order counts.

    A task streams through one conversation after another and holds, like the result, one
    letter for each turn. The number of ``rounds`` changes only the speed, never the result.
    """
    fields = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long"
    faults = find_faults(turns).select("conv_id", "turn", "role", "fault", "symbol")
    logs = stored(faults.mapInArrow(_summaries, f"{fields}, symbols string"), "turn-symbols")
    rules = frequent_pairs(logs, rounds)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = transfers(rules)
        edits = Memo(lambda symbols: cheapest_edits(compress(symbols, rules), known), 50_000)
        for batch in batches:
            found = [edits[symbols] for symbols in batch.column("symbols").to_pylist()]
            columns = {name: batch.column(name) for name in ("conv_id", *COUNTS)}
            columns["cost"] = pa.array([cost for cost, _ in found], pa.int64())
            columns["audit"] = pa.array([audit for _, audit in found], pa.string())
            yield pa.record_batch(columns)

    return logs.mapInArrow(repair, f"{fields}, cost long, audit string")


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("conv_id", pa.int64()), ("position", pa.int64()), ("turn", pa.int64())]
        + [("role", pa.string()), ("text", pa.string()), ("edit", pa.string())]
    )
    conv, audit, at, state, position, rows = None, "", 0, START, 0, []

    def put(turn: int | None, role: str | None, text: str, edit: str) -> None:
        nonlocal state, position
        if role is None:
            role = NAMES[NEXT[state]]
        state = SYSTEM if role[:1] == "s" else NEXT[state]
        rows.append((conv, position, turn, role, text, edit))
        position += 1

    def insert() -> None:
        nonlocal at
        while audit[at : at + 1] == "I":
            put(None, None, "", "I")
            at += 1

    def flush() -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
        made = pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
        rows.clear()
        return made

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[-1] is not None:
                insert()
                conv, audit, at, state, position = row[0], row[-1], 0, START, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                put(row[1], row[2] if edit == "K" else None, row[3], edit)
        yield flush()
    insert()
    yield flush()


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, position, turn, role, text, edit``.

    ``plans`` comes from :func:`plan_repairs` over the same ``turns``. Inserted turns have no
    ``turn`` and an empty text. Conversations of which nothing is left have no rows. Those of
    one conversation lie in one partition, in order.
    """
    rows = _turns(turns).withColumn("audit", F.lit(None).cast("string"))
    marks = plans.select("conv_id", "audit").withColumns(
        {"turn": F.lit(None).cast("long"), "role": F.lit(None).cast("string")}
        | {"text": F.lit(None).cast("string"), "digest": F.lit(None).cast("binary")}
    )
    dealt = rows.unionByName(marks).repartition("conv_id")
    # The plan of a conversation has no role, so it comes before all of its turns.
    dealt = dealt.sortWithinPartitions("conv_id", F.col("role").isNotNull(), "turn", "role", "digest")
    return dealt.select("conv_id", "turn", "role", "text", "audit").mapInArrow(
        _apply, "conv_id long, position long, turn long, role string, text string, edit string"
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: list[tuple[int | None, object]] = []

    def flush(rows: list) -> pa.RecordBatch:
        ids, sums = [conv for conv, _ in rows], [digest.hexdigest() for _, digest in rows]
        return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(sums, pa.string())})

    for batch in batches:
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if position == 0:
                done.append((conv, hashlib.sha256()))
            done[-1][1].update(("\n" * (position > 0) + f"{role}:{text}").encode())
        yield flush(done[:-1])
        del done[:-1]
    yield flush(done)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair plan of every id in ``conversations`` and a digest of what the repair leaves.

    ``repaired_sha256`` is taken over the lines ``role:text`` of the repaired turns. An id
    without turns has zeros, an empty audit and the digest of nothing.
    """
    plans = stored(plan_repairs(turns), "repair-plans")
    repaired = repaired_turns(turns, plans).select("conv_id", "position", "role", "text")
    digests = repaired.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    for part in (plans, digests):
        named = part.withColumnRenamed("conv_id", "id")
        ids = ids.join(named, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.fillna(dict.fromkeys([*COUNTS, "cost"], 0) | nothing)
