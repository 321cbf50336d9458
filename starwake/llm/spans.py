"""Column functions over spans: arrays of structs with a ``kind``, a ``start`` and an exclusive ``end``.

Positions are zero-based code point offsets, and each array is sorted by ``start``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_prepend,
    concat,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

# Indexing by code point scans from the start of the string, so text is first split into blocks of this many code points.
_BLOCK_SIZE = 512


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Overlapping spans share the first placeholder.

    Runtime scales with the text length plus the number of spans, not with their product.
    """

    def build_redacted_text(context: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            # A span overlaps no earlier span if and only if all spans that started before it have already ended.
            prev_end = context["ends"][index]
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                prev_end <= span["start"],
                concat(
                    _substring_from_blocks(context["blocks"], prev_end, span["start"]),
                    placeholder,
                ),
            )

        return concat(
            array_join(transform(spans, redact_segment), ""),
            substr(text, array_max(context["ends"]) + 1),
        )

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0).alias(
        "blocks"
    )
    ends = array_prepend(sort_array(spans["end"]), 0).alias("ends")
    # Pass blocks and ends as a lambda argument so they are evaluated once instead of once per span.
    return when(size(spans) == 0, text).otherwise(
        transform(array(struct(blocks, ends)), build_redacted_text)[0]
    )


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    first, last = ((position / _BLOCK_SIZE).cast("int") for position in (start, end))
    return substr(
        array_join(F.slice(blocks, first + 1, last - first + 1), ""),
        start % _BLOCK_SIZE + 1,
        end - start,
    )
