"""Secrets in texts: rules looked up in a trigram index first, then matched where they can occur."""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_, or_
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitlens.sources.scratch import write_once


class Rule(NamedTuple):
    """A kind of secret: matches of `pattern` whose `group` has `least` characters or more.

    Those of a `long` rule are masked first, as a mask of another rule within would end them early.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    long: bool = False


#: A line break as it is or as source code and JSON write it, with what may indent or quote the lines.
QUOTE = r"""[\x20\t"'+,>#*]*+"""
BREAK = rf"(?:{QUOTE}(?:\r?\n|(?:\\r)?\\n(?:{QUOTE}\r?\n)?+){QUOTE})"
GAP = rf"(?:{BREAK}|\x20++)"
#: A private key from its first line to its last or, without one, to the last line of base64. Where line
#: breaks became spaces, a short word is base64 only if it is padded or the key's last line follows.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{GAP}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]++)*+(?:{BREAK}(?={BREAK}))?+"
    rf"(?:(?:{GAP}[A-Za-z0-9+/]{{16,}}+=*+|{GAP}[A-Za-z0-9+/]++(?:=++|(?=\s*-----END))"
    rf"|{BREAK}[A-Za-z0-9+/]++(?={BREAK}|[\"']|\s*\Z))(?=[\s\\\"',;]|-----END|\Z))*+"
    rf"(?:{GAP}*+-----END [A-Z ]*PRIVATE KEY-----)?"
)

BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("pem", PRIVATE_KEY, long=True),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
RULES = BASE_RULES + MORE_RULES
MOST_STRINGS = 64
#: Trigrams that one 64-bit mask holds.
MASK_BITS = 63

#: What a text must hold to match: all clauses, of each one alternative, of that all trigrams.
Query = list[list[frozenset[str]]]


def strings_of(parts) -> set[str] | None:
    """All strings that a parsed regex can match, in lower case, or None if they are many."""
    found = {""}
    for op, value in parts:
        match str(op):
            case "LITERAL":
                own = {chr(value).lower()}
            case "SUBPATTERN":
                own = strings_of(value[-1])
            case "BRANCH":
                branches = [strings_of(x) for x in value[1]]
                own = None if None in branches else set().union(*branches)
            case "IN":
                own = {chr(x).lower() for _, x in value} if all(str(k) == "LITERAL" for k, _ in value) else None
            case "MAX_REPEAT" if value[1] == 1:
                own = strings_of(value[2])
                own = None if own is None else own | ({""} if value[0] == 0 else set())
            case _:
                own = None
        if own is None or len(found) * len(own) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, own)}
    return found


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of a regex holds in lower case; empty if none are mandatory."""
    clauses: Query = []
    run = {""}

    def end_run() -> None:
        if min(map(len, run)) >= 3:
            clauses.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in sorted(run)])

    for part in regex_parser.parse(pattern):
        own = strings_of([part])
        if own is None or len(run) * len(own) > MOST_STRINGS:
            end_run()
            run = {""}
        else:
            run = {a + b for a, b in product(run, own)}
    end_run()
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str], text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The inverted index: a row of `trigram` (its place in the list) and `doc_id` for each text with it."""
    lower = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text).alias("lower"))
    here = F.array(*[F.when(F.contains("lower", F.lit(x)), i) for i, x in enumerate(trigrams)])
    return lower.select(F.explode(F.array_compact(here)).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, trigrams: list[str], queries: dict[str, Query]) -> DataFrame:
    """`doc_id` and `kinds`, the names of the queries whose postings' intersections leave the document in.

    Postings are intersected per document, by masks of the trigrams that it occurs under.
    """
    masks = postings.groupBy("doc_id").agg(
        *[
            F.coalesce(F.bit_or(F.when(F.col("trigram").between(at, at + MASK_BITS - 1), F.expr(f"shiftleft(1L, trigram - {at})"))), F.lit(0)).alias(f"mask{at}")
            for at in range(0, len(trigrams), MASK_BITS)
        ]
    )

    def holds(alternative: frozenset[str]) -> Column:
        bits: dict[int, int] = {}
        for x in alternative:
            at, bit = divmod(trigrams.index(x), MASK_BITS)
            bits[at] = bits.get(at, 0) | 1 << bit
        return reduce(and_, [F.col(f"mask{at * MASK_BITS}").bitwiseAND(F.lit(x).cast("long")) == x for at, x in bits.items()])

    found = [
        F.when(reduce(and_, [reduce(or_, map(holds, clause)) for clause in query]), kind) for kind, query in queries.items()
    ]
    return masks.select("doc_id", F.array_compact(F.array(*found)).alias("kinds")).where(F.size("kinds") > 0)


def rule_parts(text: str, rule: Rule) -> Column:
    """The text cut at every match of a rule: `before` it, `match` (null after the last), `counts`."""
    pattern = F.lit(rule.pattern)
    return F.transform(
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("before"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
        ),
        lambda x: F.struct(
            x["before"].alias("before"),
            x["match"].alias("match"),
            F.coalesce(F.length(x["value"]) >= rule.least, F.lit(False)).alias("counts"),
        ),
    )


def rule_spans(text: str, rule: Rule, number: int) -> Column:
    """`start`, `kind` (number of the rule) and `stop` of a rule's matches, in code points."""
    none = F.expr("cast(array() as array<struct<start:int,kind:int,stop:int>>)")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        stop = start + F.coalesce(F.length(x["match"]), F.lit(0))
        own = F.struct(start.alias("start"), F.lit(number).alias("kind"), stop.alias("stop"))
        spans = F.when(x["counts"], F.concat(state["spans"], F.array(own))).otherwise(state["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.aggregate(rule_parts(text, rule), start, step, lambda state: state["spans"])


def with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """Documents as `row`, `doc_id`, `text`, and for each rule whether its pattern must be tried.

    Rules with mandatory trigrams are tried on what the index leaves in, the others on every text.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if not queries:
        return rows, {r.kind: F.lit(True) for r in rules}
    trigrams = sorted({x for q in queries.values() for clause in q for alternative in clause for x in alternative})
    postings = write_once(trigram_postings(docs, trigrams), "trigram-postings")
    left = candidates(postings, trigrams, queries).withColumnRenamed("doc_id", "posted")
    tried = {r.kind: F.coalesce(F.array_contains("kinds", r.kind), F.lit(False)) if r.kind in queries else F.lit(True) for r in rules}
    return rows.join(left, F.col("doc_id").eqNullSafe(F.col("posted")), "left"), tried


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`doc_id` and `spans` of secrets in every whole text: arrays of (start, kind, stop), sorted.

    `kind` is the rule's place in `rules`; positions count code points, the stop is exclusive. Matches
    of a rule don't overlap, those of different rules may. Null and empty texts have no spans; repeated
    rows are scanned each.
    """
    rows, tried = with_candidates(docs, rules)
    none = F.expr("cast(array() as array<struct<start:int,kind:int,stop:int>>)")
    spans = [F.when(tried[r.kind], rule_spans("text", r, i)).otherwise(none) for i, r in enumerate(rules)]
    return rows.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in `text` replaced by `mask`; all other columns stay as they are."""
    rows, tried = with_candidates(docs, rules)
    for rule in sorted(rules, key=lambda x: not x.long):
        parts = F.transform(
            rule_parts("text", rule),
            lambda x: F.concat(x["before"], F.when(x["counts"], mask).otherwise(F.coalesce(x["match"], F.lit("")))),
        )
        rows = rows.withColumn("text", F.when(tried[rule.kind], F.array_join(parts, "")).otherwise(F.col("text")))
    text = F.when(F.col("row.text").isNotNull(), F.col("text"))
    return rows.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def spans_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as `kind:start:stop`, joined by commas."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["stop"])), ","
    )
