"""Column expressions for arrays of spans: structs with `start` and exclusive `end` as zero-based code point offsets.

All expressions are subquadratic in both text length and span count.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stopflow.functions.once import bind_once

# Prepended to each UTF-32 slice so the decoder never mistakes the slice's first character for a BOM.
BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def record(**fields: Column | str | float) -> Column:
    """Build a struct from columns and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def find_all(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost, non-overlapping matches of a Java regex, which must not match the empty string.

    Each span includes the matched `value`, plus up to `context_chars` characters of `before` and `after` context.
    The context never extends into another match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            prefix_scan(end_deltas, lambda left, right: left + right),
            lambda end, i: record(
                start=end - F.length(matches[i]),
                end=end,
                value=matches[i],
                before=F.substring(gaps[i], -context_chars, context_chars),
                after=F.substring(gaps[i + 1], 1, context_chars),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return spans_when(
            F.size(matches) > 0,
            bind_once(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_if_matched
    )


def spans_when(condition: Column, spans: Column) -> Column:
    """Return `spans` when `condition` is true; otherwise return an empty array without evaluating `spans`."""
    return F.when(condition, spans).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(bound_values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(bound_values) + 1).cast("int")),
            bound_values,
            scan_step,
        )

    return bind_once(values, scan)


def with_previous_max_end(spans: Column) -> Column:
    """Add `reach` to each span: the maximum `end` of the preceding spans, or 0. Spans must be sorted by `start`."""

    def add_max_end(bound_spans: Column) -> Column:
        previous_ends = F.transform(
            bound_spans,
            lambda _, i: F.coalesce(F.get(bound_spans, i - 1)["end"], F.lit(0)),
        )
        return F.zip_with(
            bound_spans,
            prefix_scan(previous_ends, F.greatest),
            lambda span, end: span.withField("reach", end),
        )

    return bind_once(spans, add_max_end)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted `spans` in `text` with `[KIND]`. Overlapping spans merge and use the first span's `kind`."""

    def redact(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BYTE_ORDER_MARK), chunk), "UTF-32")

        def render_segment(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= span.reach,
                F.concat(slice_text(span.reach, span.start), placeholder),
            )

        trailing_text = slice_text(F.array_max(spans["end"]), F.length(text))
        return F.concat(
            F.array_join(F.transform(with_previous_max_end(spans), render_segment), ""),
            trailing_text,
        )

    return F.when(
        F.size(spans) > 0,
        bind_once(F.encode(F.make_valid_utf8(text), "UTF-32"), redact),
    ).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
