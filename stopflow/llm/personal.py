"""Finding personal data by gradient boosting over candidate spans, in built-in functions only.

Matches of the strict formats always count. Beyond them, loose generators propose overlapping candidates, boosted
trees judge each by its format and its context, and a calibrated threshold per kind selects those to redact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopflow.functions.once import built_once, bind_once
from stopflow.llm.boosting import BoostedTrees
from stopflow.llm.documents import text_or_empty
from stopflow.llm.personal_formats import (
    CONTEXT_CHARS,
    CUES,
    CANDIDATE_FORMATS,
    STRICT_FORMATS,
    Format,
    features,
)
from stopflow.llm.spans import (
    find_all,
    spans_when,
    record,
    redact_spans,
    with_previous_max_end,
)

UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class PersonalDataModel:
    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_personal_data_model(
    annotated: DataFrame, precision: float = 0.97, max_candidates: int = 20_000
) -> PersonalDataModel:
    """Learn from texts whose `spans` (start, end, kind) are marked. A candidate is right if it is exactly one of them.

    At most `max_candidates` are drawn, by a hash of their text. Two thirds fit the trees. The rest calibrate them,
    and set each kind's threshold to the lowest probability, 0.5 at least, that gives `precision`.
    """

    def place(span: Column) -> Column:
        return record(
            start=span.start.cast("int"), end=span.end.cast("int"), kind=span.kind
        )

    marked = F.exists("spans", lambda span: place(span) == place(F.col("candidate")))
    proposed = annotated.select(
        F.xxhash64("text").alias("draw"),
        "spans",
        F.explode(_candidates()).alias("candidate"),
    )
    examples = proposed.select(
        "draw", "candidate.kind", "candidate.features", F.coalesce(marked, F.lit(False))
    )
    rows = examples.orderBy("draw", "features").limit(max_candidates).collect()
    if len({row.draw % 3 == 0 for row in rows}) < 2:
        raise ValueError("the annotated texts hold too few candidates to learn from")
    draws, kinds, inputs, labels = map(np.array, zip(*rows, strict=True))
    held = draws % 3 == 0
    labels = labels.astype(float)

    trees = BoostedTrees.fit(inputs[~held], labels[~held]).calibrated(
        inputs[held], labels[held]
    )
    chances, thresholds = trees.predict(inputs), {}
    for kind in CUES:
        own = held & (kinds == kind)
        thresholds[kind] = _threshold(chances[own], labels[own], precision)
    return PersonalDataModel(trees, thresholds)


def with_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Add `personal_data`: the spans in the whole `text`, as `start`, `end`, `kind`, `strict` and `probability`.

    They are ordered by start; then the longer, the strict, the likelier and the kind's name come first. A selected
    candidate that lies within earlier spans is left out. Null and empty texts have none. Every row is scanned on its
    own and without a shuffle, so repeated rows, null ids and all other columns stay, and an empty table stays empty.
    """
    thresholds = F.create_map(
        *[F.lit(part) for pair in model.thresholds.items() for part in pair]
    )

    def span(match: Column, strict: bool, probability: Column | float) -> Column:
        return record(
            start=match.start,
            end=match.end,
            kind=match.kind,
            strict=strict,
            probability=probability,
        )

    def keyed(one: Column) -> Column:
        return record(
            start=one.start,
            longer=-one.end,
            loose=~one.strict,
            doubt=-one.probability,
            span=one,
        )

    certain = F.transform(_find_strict_matches(), lambda match: span(match, True, 1.0))
    judged = F.transform(
        _candidates(),
        lambda match: span(match, False, model.trees.probability(match.features)),
    )
    selected = F.filter(judged, lambda one: one.probability >= thresholds[one.kind])
    ordered = F.sort_array(F.transform(F.concat(certain, selected), keyed))["span"]
    needed = F.filter(
        with_previous_max_end(ordered), lambda one: one.strict | (one.end > one.reach)
    )
    return docs.withColumn(
        "personal_data", F.transform(needed, lambda one: one.dropFields("reach"))
    )


def redact_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """The same rows and columns, with `[KIND]` in place of what `with_personal_data` finds. A null text stays null."""
    scanned = with_personal_data(docs.select("text", F.struct("*").alias("row")), model)
    cleaned = F.col("row").withField(
        "text", redact_spans(F.col("text"), F.col("personal_data"))
    )
    return scanned.select(cleaned.alias("row")).select("row.*")


@built_once
def _find_strict_matches() -> Column:
    return _find_matches(STRICT_FORMATS, context=0)


@built_once
def _candidates() -> Column:
    proposed = _find_matches(CANDIDATE_FORMATS, CONTEXT_CHARS)
    return F.transform(
        proposed, lambda match: match.withField("features", features(match.kind, match))
    )


def _find_matches(formats: Sequence[Format], context: int) -> Column:
    """The valid matches of all the formats, each with its `kind`. The text is searched once for each clue."""
    text = text_or_empty()

    def of(form: Format, present: Column) -> Column:
        valid = F.filter(
            find_all(text, form.pattern, context), lambda match: form.valid(match.value)
        )
        labelled = F.transform(
            valid, lambda match: match.withField("kind", F.lit(form.kind))
        )
        return spans_when(F.arrays_overlap(present, F.lit(list(form.clues))), labelled)

    clues = F.lit(sorted({clue for form in formats for clue in form.clues}))
    found = F.filter(clues, lambda clue: text.contains(clue))
    return bind_once(
        found, lambda present: F.concat(*[of(form, present) for form in formats])
    )


def _threshold(chances: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.unique(np.append(chances[chances > 0.5], 0.5)):
        chosen = labels[chances >= threshold]
        if len(chosen) and chosen.mean() >= precision:
            return float(threshold)
    return UNREACHABLE_THRESHOLD
