"""Boolean trigram queries that every match of a regex satisfies, and an inverted index to evaluate them.

Based on Cox, "Regular expression matching with a trigram index" (2012). Trigrams are lowercase ASCII, so one index
serves both case-sensitive and case-insensitive rules.
"""

import operator
import re
import warnings
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.once import bind_once

MAX_LITERALS = 8
REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Python parses differently from Java: Unicode and verbose flags, \v, octal escapes, nested classes.
JAVA_ONLY_SYNTAX = re.compile(r"\(\?[a-zA-Z-]*[uUx]|\\[v0]|(?<!\\)\[(?:\\.|[^\]\\])*\[")


@dataclass(frozen=True)
class Query:
    """An AND (if `needs_all`) or OR of `parts`, each a trigram or a subquery. An empty AND is always true."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *[
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            ]
        )

    def evaluate(self, get_bitmap: Callable[[str], Column]) -> Column:
        """Evaluate the query by combining its trigram bitmaps with bitwise AND and OR."""
        bitmaps = [
            get_bitmap(part) if isinstance(part, str) else part.evaluate(get_bitmap)
            for part in self.parts
        ]
        return reduce(
            lambda acc, x: acc.bitwiseAND(x) if self.needs_all else acc.bitwiseOR(x),
            bitmaps,
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that any text matching the Java regex satisfies, or MATCH_ALL if no required trigram is found."""
    if JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _build_sequence_query(regex_parser.parse(pattern))
    except (re.error, FutureWarning):
        return MATCH_ALL


def doc_block_id() -> Column:
    """Return the document's block id. Each postings bitmap covers a block of 64 ids; null ids are treated as 0."""
    return F.shiftright(_doc_id_or_zero(), 6)


def doc_bitmask() -> Column:
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(_doc_id_or_zero(), F.lit(64)).cast("int"),
    )


def build_trigram_postings(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build an inverted index of `trigrams`: `trigram`, `block` and `bits`, a bitmap of the matching documents."""
    matched_trigrams = bind_once(
        F.lower("text"),
        lambda text: F.filter(
            F.lit(sorted(trigrams)), lambda trigram: text.contains(trigram)
        ),
    )
    postings = docs.select(
        F.explode(matched_trigrams).alias("trigram"),
        doc_block_id().alias("block"),
        "doc_id",
    )
    return postings.groupBy("trigram", "block").agg(
        F.bit_or(doc_bitmask()).alias("bits")
    )


def compute_candidate_bitmaps(
    postings: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Return each `block` that has candidates, with `bitmaps` holding one bitmap of matching documents per query."""
    blocks = postings.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias("of")
    )
    bitmaps = [
        query.evaluate(
            lambda trigram: F.coalesce(F.col("of")[trigram], F.lit(0).cast("long"))
        )
        for query in queries
    ]
    return blocks.select("block", F.array(*bitmaps).alias("bitmaps")).filter(
        F.exists("bitmaps", lambda bits: bits != 0)
    )


def _doc_id_or_zero() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0))


def _and_queries(queries: Iterable[Query]) -> Query:
    return Query(
        True,
        frozenset().union(
            *[query.parts if query.needs_all else {query} for query in queries]
        ),
    )


def _or_queries(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        Query(False, alternatives)
        if len(alternatives) > 1
        else next(iter(alternatives))
    )


def _build_literals_query(literals: set[str]) -> Query:
    """Build an OR query using the fewest trigrams that cover each literal; more would add little selectivity."""

    def get_covering_trigrams(text: str) -> frozenset[str]:
        return frozenset(
            text[min(i, len(text) - 3) :][:3]
            for i in range(0, len(text), 3)
            if len(text) >= 3
        )

    return _or_queries(Query(True, get_covering_trigrams(text)) for text in literals)


def _build_sequence_query(nodes: Iterable[tuple]) -> Query:
    """Expand consecutive nodes into sets of at most MAX_LITERALS literals, and AND the resulting queries."""
    clauses, literals = [], {""}
    for opcode, operand in nodes:
        node_literals = _expand_node(opcode, operand)
        if concatenated := _concat_literals(literals, node_literals):
            literals = concatenated
        else:
            clauses += [
                _build_literals_query(literals),
                (
                    MATCH_ALL
                    if node_literals
                    else _build_subpattern_query(opcode, operand)
                ),
            ]
            literals = node_literals or {""}
    return _and_queries([*clauses, _build_literals_query(literals)])


def _build_subpattern_query(opcode, operand) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _build_sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _or_queries(map(_build_sequence_query, operand[1]))
    if opcode in REPEAT_OPCODES:
        min_count, _, body = operand
        return _build_sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _expand_node(opcode, operand) -> set[str] | None:
    """Return all literals a node matches, lowercased, or None if it can't be expanded to a small ASCII set."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if operand < 128 else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.BRANCH:
        return _union_literals(map(_expand_sequence, operand[1]))
    if opcode is syntax.IN:
        return _union_literals(_expand_node(*member) for member in operand)
    if opcode is syntax.RANGE and operand[1] - operand[0] < MAX_LITERALS:
        return _union_literals(
            _expand_node(syntax.LITERAL, code)
            for code in range(operand[0], operand[1] + 1)
        )
    if opcode in REPEAT_OPCODES and operand[1] <= 3:
        min_count, max_count, body = operand
        return _union_literals(
            _expand_sequence(list(body) * count)
            for count in range(min_count, max_count + 1)
        )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_literals, (_expand_node(*node) for node in nodes), {""})


def _concat_literals(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads and tails and len(heads) * len(tails) <= MAX_LITERALS:
        return {head + tail for head in heads for tail in tails}
    return None


def _union_literals(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    if (
        all(alternatives)
        and len(literals := reduce(operator.or_, alternatives)) <= MAX_LITERALS
    ):
        return literals
    return None
