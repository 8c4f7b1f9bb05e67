"""Secret scanning backed by a trigram index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Intersecting the postings gives each rule's candidate
documents, and the regex runs only on those. A rule with no required trigrams falls back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.llm.documents import text_or_empty
from stopflow.llm.spans import find_all, spans_when, record, redact_spans
from stopflow.llm.trigrams import (
    MATCH_ALL,
    doc_bitmask,
    doc_block_id,
    compute_candidate_bitmaps,
    build_trigram_postings,
    build_trigram_query,
)
from stopflow.workspace import stage


@dataclass(frozen=True)
class Rule:
    """A detection rule: a match of the Java regex `pattern` is a secret of type `kind` if `check` matches within it."""

    kind: str
    pattern: str
    check: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        check=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of common keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*+(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer_token", r"Bearer [A-Za-z0-9._~+/-]{32,}=*"),
    Rule("url_password", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
)
RULES = BASE_RULES + FORMAT_RULES


def with_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add `secrets`: each rule's leftmost, non-overlapping matches in the full `text`, as `start`, `end`, `kind`.

    Spans are sorted by start, then by rule order, and spans from different rules may overlap. Null and empty texts
    have no spans. Results are computed per row, so null or duplicate ids only enlarge the candidate set.
    All other columns are preserved, and an empty input gives an empty output.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if not queries:
        return docs.withColumn("secrets", _find_verified_spans(rules, {}))

    postings = build_trigram_postings(
        docs, set().union(*[query.trigrams() for query in queries.values()])
    )
    # Materialize the candidates so Spark can use their actual size to decide whether to broadcast them.
    candidates, _ = stage(compute_candidate_bitmaps(postings, list(queries.values())))
    is_candidate = {
        rule: candidates.bitmaps[i].bitwiseAND(doc_bitmask()) != 0
        for i, rule in enumerate(queries)
    }
    joined = docs.join(candidates, doc_block_id() == candidates.block, "left")
    return joined.withColumn("secrets", _find_verified_spans(rules, is_candidate)).drop(
        candidates.block, candidates.bitmaps
    )


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace secrets found by `with_secrets` with `[KIND]`, preserving all rows and columns. Null text stays null."""
    scanned = with_secrets(
        docs.select("doc_id", "text", F.struct("*").alias("row")), rules
    )
    redacted = F.col("row").withField(
        "text", redact_spans(F.col("text"), F.col("secrets"))
    )
    return scanned.select(redacted.alias("row")).select("row.*")


def _find_verified_spans(
    rules: Sequence[Rule], is_candidate: dict[Rule, Column]
) -> Column:
    def find_rule_spans(order: int, rule: Rule) -> Column:
        matches = F.filter(
            find_all(text_or_empty(), rule.pattern),
            lambda match: match.value.rlike(rule.check),
        )
        spans = F.transform(
            matches,
            lambda match: record(
                start=match.start, order=order, end=match.end, kind=rule.kind
            ),
        )
        return spans_when(is_candidate.get(rule, F.lit(True)), spans)

    sorted_spans = F.sort_array(
        F.concat(*[find_rule_spans(order, rule) for order, rule in enumerate(rules)])
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("order"))
