"""Repair of conversations by the fewest edits, found once for every sequence of roles and faults.

Each turn is a symbol: its role and what is wrong with it. Pairs of symbols that are frequent in all
conversations become rules of a grammar, pairs of those become rules again (Re-Pair). For a rule, a
min-plus matrix holds the cheapest edits from each state of the expected order of roles to each other.
It is computed once from its two parts; a conversation is then a product of few matrices.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitlens.sources.scratch import write_once

SPACES = " \t\n\x0b\x0c\r"
#: States of the expected order: an optional system turn, then user and assistant in turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a kept turn leads, by state and first letter of its role.
KEEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns to insert at the end, so that the last one is the assistant's.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Symbols of turns: the role's letter, `o` for any other role; in capitals if the text is cut off.
GONE = "x"
TURNS = "suaoSUAO" + GONE
RULES = 512
RULES_A_ROUND = 64
FIRST_RULE = 0x100
#: Turns whose symbols are joined at first, so that no list of single turns grows with a conversation.
BLOCK_BITS = 12

#: A text, or two ropes one after the other.
Rope = str | tuple["Rope", "Rope"]


class Edits(NamedTuple):
    """The cheapest edits between two states; of equally cheap ones, the first in ASCII order.

    `rank` orders the edits from one state to all others as their letters would. All of them end with a
    turn's own edit and cover the same turns, so none is the beginning of another: ropes that start with
    different parts are ordered by those, and letters are never compared again.
    """

    cost: int
    rank: int
    letters: Rope


#: By state before: the edits that lead to each state after.
Row = dict[int, Edits]


def next_role(state: int) -> int:
    """The state after an inserted or renamed turn, which takes the role that is due."""
    return ASSISTANT if state == USER else USER


def turn_row(symbol: str, state: int) -> Row:
    """The edits of one turn, with what is inserted before it."""
    best: dict[int, tuple[int, str]] = {}
    role, extra = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    for inserted in range(3):
        cost, letters = INSERT * inserted, "I" * inserted
        options = [(state, cost + DELETE, letters + "D")]
        if symbol != GONE:
            options.append((next_role(state), cost + RENAME + extra, letters + "R"))
            if (state, role) in KEEPS:
                options.append((KEEPS[state, role], cost + extra, letters + "K"))
        for after, *edits in options:
            best[after] = min(best.get(after, tuple(edits)), tuple(edits))
        state = next_role(state)
    order = sorted(letters for _, letters in best.values())
    return {after: Edits(cost, order.index(letters), letters) for after, (cost, letters) in best.items()}


def follow(row: Row, matrix: list[Row]) -> Row:
    """A row of the min-plus product: the edits of `row`, each followed by those of the matrix."""
    best: dict[int, tuple[int, int, int, Rope]] = {}
    for between, first in row.items():
        for after, then in matrix[between].items():
            found = (first.cost + then.cost, first.rank, then.rank, (first.letters, then.letters))
            if after not in best or found[:3] < best[after][:3]:
                best[after] = found
    order = sorted(x[1:3] for x in best.values())
    return {after: Edits(x[0], order.index(x[1:3]), x[3]) for after, x in best.items()}


def spell(rope: Rope) -> str:
    letters, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            todo += [part[1], part[0]]
    return "".join(letters)


class Grammar:
    """Rules that each stand for a pair of symbols, with a matrix for every symbol."""

    def __init__(self):
        self.rules: dict[str, str] = {}
        self.matrices = {x: [turn_row(x, state) for state in range(4)] for x in TURNS}

    def add(self, pair: str) -> None:
        symbol = chr(FIRST_RULE + len(self.rules))
        self.rules[symbol] = pair
        self.matrices[symbol] = [follow(row, self.matrices[pair[1]]) for row in self.matrices[pair[0]]]

    def shorten(self, turns: str) -> str:
        for symbol, pair in self.rules.items():
            if len(turns) < 2:
                break
            turns = turns.replace(pair, symbol)
        return turns

    def repair(self, turns: str) -> tuple[int, str]:
        """Cost and letters of the cheapest edits of a whole conversation."""
        row: Row = {START: Edits(0, 0, "")}
        for symbol in self.shorten(turns):
            row = follow(row, self.matrices[symbol])
        cost, _, state = min((x.cost + INSERT * CLOSING[state], x.rank, state) for state, x in row.items())
        return cost, spell(row[state].letters) + "I" * CLOSING[state]


def apart(pairs: list[str]) -> list[str]:
    """Of pairs in order of preference, those whose occurrences don't overlap with one before."""
    firsts, seconds, chosen = set(), set(), []
    for pair in pairs:
        if pair[0] not in seconds and pair[1] not in firsts:
            firsts.add(pair[0])
            seconds.add(pair[1])
            chosen.append(pair)
    return chosen


def learn_grammar(sequences: DataFrame, rules: int = RULES) -> Grammar:
    """Rules for the most frequent pairs of symbols in the column `turns`, counted over all rows.

    Each round counts the pairs of what the rules so far leave, and adds rules until no pair occurs twice
    or there are `rules`. The number only decides how far sequences shrink, never what is found. A task
    sends one count per pair, and there are at most as many pairs as symbols squared.
    """
    grammar = Grammar()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorten, counts = lru_cache(1 << 16)(grammar.shorten), Counter()
        for batch in batches:
            for turns in batch["turns"].to_pylist():
                short = shorten(turns)
                counts.update(map("".join, zip(short, short[1:])))
        yield pa.RecordBatch.from_pydict({"pair": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    while len(grammar.rules) < rules:
        counted = sequences.select("turns").mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = counted.where("n > 1").orderBy(F.desc("n"), "pair").limit(min(RULES_A_ROUND, rules - len(grammar.rules)))
        found = [x["pair"] for x in frequent.collect()]
        if not found:
            break
        for pair in apart(found):
            grammar.add(pair)
    return grammar


def number_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `turn`, `role`, `text` and `place`, which puts the turns of each conversation in order.

    They are ordered by `turn`, nulls first, then by role and text. Ranges of that order are sorted by
    tasks of their own, so a long conversation is spread over several.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", "turn", *[F.coalesce(x, F.lit("")).alias(x) for x in order[2:]])
    ranged = rows.repartitionByRange("conv_id", "turn", F.left("role", F.lit(20)), F.left("text", F.lit(20)))
    return write_once(ranged.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "turns")


def find_repairs(numbered: DataFrame) -> DataFrame:
    """For each conversation of numbered turns: its faults, and the `cost` and `audit` of its repair.

    `gaps` counts the numbers missing between its first and last turn; `blank`, `duplicate` (role and text
    were there before) and `truncated` (no full stop, exclamation or question mark at the end) count turns
    by their first fault; `illegal` counts neighbours whose roles can't follow each other.

    `audit` has a letter for every edit, in order: K keeps a turn, R gives it the role that is due, D
    deletes it, I inserts an empty one. A renamed or inserted turn costs 3, a deleted one 4, a truncated
    one that stays 3 more. Blank and duplicate turns are always deleted.
    """
    end = F.rtrim("text", F.lit(SPACES))
    marks = numbered.select(
        "conv_id", "turn", "place", F.left("role", F.lit(1)).alias("role"), F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("same"),
        (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("open"),
    )
    seen_first = marks.groupBy("conv_id", "same").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    duplicate, blank = F.col("first").isNull(), F.col("blank")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("o")
    faults = marks.join(seen_first, "place", "left").select(
        "conv_id", "turn", "place", role.alias("role"), blank.cast("long").alias("blank"), (~blank & duplicate).cast("long").alias("duplicate"),
        (~blank & ~duplicate & F.col("open")).cast("long").alias("truncated"),
    )
    faults = write_once(faults, "turn-faults")

    gone = F.col("blank") + F.col("duplicate") > 0
    symbol = F.when(gone, GONE).when(F.col("truncated") > 0, F.upper("role")).otherwise(F.col("role"))

    def joined(parts: str, part: str) -> F.Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(parts)), lambda x: x[part]), "").alias(part)

    blocks = (
        faults.withColumn("own", F.struct("place", "role", symbol.alias("turns")))
        .groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block"))
        .agg(joined("own", "role"), joined("own", "turns"))
    )
    whole = blocks.withColumn("own", F.struct("block", "role", "turns")).groupBy("conv_id").agg(joined("own", "role"), joined("own", "turns"))
    sequences = write_once(whole, "turn-sequences")
    grammar = learn_grammar(sequences)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lru_cache(1 << 14)(grammar.repair)
        for batch in batches:
            costs, audits = zip(*map(found, batch["turns"].to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["illegal"], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                ["own_id", "illegal", "cost", "audit"],
            )

    legal = F.regexp_count("role", F.lit("(?=su|ua|au)"))
    ids = numbered.schema["conv_id"].dataType.simpleString()
    repairs = sequences.select("conv_id", (F.length("role") - 1 - legal).cast("long").alias("illegal"), "turns").mapInArrow(
        repair, f"own_id {ids}, illegal long, cost long, audit string"
    )
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"), *[F.sum(x).alias(x) for x in ("blank", "duplicate", "truncated")]
    )
    return counts.join(repairs, F.col("conv_id").eqNullSafe(F.col("own_id"))).drop("own_id")


def repaired_turns(numbered: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns `conv_id`, `role`, `text` that repairs leave, given numbered turns and their `audit`.

    The rows of a conversation follow each other in order within one partition. They are only streamed
    through its task, whatever the conversation's length.
    """
    audits = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = numbered.select("conv_id", "place", "role", "text").unionAll(audits)
    names = {USER: "user", ASSISTANT: "assistant"}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, state, out = None, iter(""), START, []

        def insert() -> str:
            """Insert what is due before the next turn; returns that turn's edit."""
            nonlocal state
            for edit in edits:
                if edit != "I":
                    return edit
                state = next_role(state)
                out.append((conv_id, names[state], ""))
            return ""

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [(), (), ()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["conv_id", "role", "text"])

        types = [pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            types[0] = batch.schema.field("conv_id").type
            for own_id, place, role, text in zip(*[batch[x].to_pylist() for x in ("conv_id", "place", "role", "text")]):
                if place < 0:
                    insert()
                    conv_id, edits, state = own_id, iter(text), START
                    continue
                edit = insert()
                if edit == "K":
                    state = KEEPS[state, role[0]]
                elif edit == "R":
                    state = next_role(state)
                    role = names[state]
                if edit != "D":
                    out.append((conv_id, role, text))
            yield flush()
        insert()
        yield flush()

    ids = numbered.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(apply, f"conv_id {ids}, role string, text string")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, for turns ordered as `repaired_turns` leaves them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, state = None, None
        ids_type = pa.null()
        for batch in batches:
            found, ids_type = [], batch.schema.field("conv_id").type
            for own_id, role, text in zip(*[batch[x].to_pylist() for x in ("conv_id", "role", "text")]):
                if state is None or own_id != conv_id:
                    if state:
                        found.append((conv_id, state.hexdigest()))
                    conv_id, state = own_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            yield rows(found, ids_type)
        if state:
            yield rows([(conv_id, state.hexdigest())], ids_type)

    def rows(found: list[tuple], ids_type: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, ids_type), pa.array(digests, pa.string())], ["own_id", "digest"])

    return turns.mapInArrow(digest, f"own_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text of every conversation in `turns`.

    See `find_repairs` for the columns; `repaired_sha256` is that of the lines `role:text` left after the
    repair. Null roles and texts count as empty; turns without a conv_id are one conversation.
    """
    numbered = number_turns(turns)
    repairs = write_once(find_repairs(numbered), "repairs")
    digests = conversation_digests(repaired_turns(numbered, repairs))
    digest = F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("own_id")), "left").select(*repairs.columns, digest)
