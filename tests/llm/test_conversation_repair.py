"""Repairs against a plain search through all edits. All turns are made up for the tests."""

import hashlib
import itertools
from functools import lru_cache

import pytest

from splitlens.llm.conversation_repair import Grammar, find_repairs, number_turns, repair_report, repaired_turns

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: str) -> tuple[int, str]:
    """Cost and letters of the best edits, tried one by one: x must go, capitals are cut off."""

    @lru_cache(None)
    def go(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def then(cost: int, letter: str, *state) -> None:
            rest = go(*state)
            found.append((cost + rest[0], letter + rest[1]))

        for role in set(FOLLOWS[last]) & set("ua"):
            if inserted < 2:
                then(3, "I", i, role, inserted + 1)
        if i < len(turns):
            then(4, "D", i + 1, last, 0)
            if turns[i] != "x":
                extra = 3 if turns[i].isupper() else 0
                for role in FOLLOWS[last]:
                    if role == turns[i].lower():
                        then(extra, "K", i + 1, role, 0)
                    if role != "s":
                        then(3 + extra, "R", i + 1, role, 0)
        return min(found, default=(10**9, ""))

    return go(0, "", 0)


def test_repairs_are_the_cheapest_and_first_in_order():
    grammar = Grammar()
    for pair in ("ua", "UA", "xu", "Āu", "ĀĀ", "oS"):
        grammar.add(pair)
    for n in range(5):
        for turns in map("".join, itertools.product("suaoSUAx", repeat=n)):
            assert grammar.repair(turns) == cheapest(turns), turns


def test_rules_change_no_result():
    turns = "suauaxuaUAuaoauaua" * 5
    grammar = Grammar()
    plain = grammar.repair(turns)
    for pair in ("ua", "ĀĀ", "uā", "āĀ"):
        grammar.add(pair)
    assert len(grammar.shorten(turns)) < 0.6 * len(turns) and grammar.repair(turns) == plain == cheapest(turns)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 7, "tool", "cut o"),
    (3, None, None, None), (3, None, "user", " \t"),
    (None, 5, "assistant", "Yes."), (None, 5, "assistant", "No."),
]


FIELDS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, place string")


def test_report_of_odd_conversations(turns):
    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    found = {r.conv_id: tuple(r)[1:] for r in repair_report(turns).select("conv_id", *FIELDS).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (2, 0, 1, 1, 2, 10, "KDR", digest("user:Why?", "assistant:cut o")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest()),
        None: (0, 0, 0, 0, 1, 3, "RK", digest("user:No.", "assistant:Yes.")),
    }


def test_empty_table(turns):
    assert repair_report(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_across_blocks(spark):
    rows = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    numbered = number_turns(rows.where("turn <> 9001"))
    repairs = find_repairs(numbered)
    row = repairs.first()
    assert (row.gaps, row.illegal, row.cost, len(row.audit)) == (1, 1, 3, 20_000) and row.audit.count("I") == 1
    kept = repaired_turns(numbered, repairs).collect()
    assert [r.role for r in kept] == ["user", "assistant"] * 10_000
    assert [int(r.text[:-1]) for r in kept if r.text] == [i for i in range(20_000) if i != 9001]
