"""Native Spark expressions for arrays of text spans. Offsets are in code points, and `end` is exclusive."""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.llm.arrays import let, prefix_scan

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def match_end_offsets(text: Column, pattern: str, matches: Column) -> Column:
    """Return the end offset of each match. `matches` must hold every match of `pattern`, and none may be empty."""
    gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
    return prefix_scan(
        F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)),
        operator.add,
    )


def mask_spans(
    text: Column, spans: Column, placeholder: str, start: str = "start"
) -> Column:
    """Replace each span in `text` with `placeholder`, merging overlapping spans into a single replacement."""

    def build_masked_text(
        utf32_bytes: Column, ranges: Column, running_max_end: Column
    ) -> Column:
        def slice_text(start_offset: Column, end_offset: Column) -> Column:
            segment = F.substring(
                utf32_bytes, 4 * start_offset + 1, 4 * (end_offset - start_offset)
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), "UTF-32")

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), F.lit(placeholder)),
            )

        suffix = slice_text(F.array_max(running_max_end), F.length(text))
        return F.concat(
            F.array_join(F.transform(ranges, render_gap_and_placeholder), ""), suffix
        )

    def mask_ranges(ranges: Column) -> Column:
        # UTF-32 allows random access by code point; UTF-8 would need a scan from the start for every span.
        return let(
            F.encode(text, "UTF-32"),
            lambda utf32_bytes: let(
                prefix_scan(ranges["end"], F.greatest),
                lambda running_max_end: build_masked_text(
                    utf32_bytes, ranges, running_max_end
                ),
            ),
        )

    sorted_ranges = F.sort_array(
        F.transform(
            spans,
            lambda span: F.struct(span[start].alias("start"), span.end.alias("end")),
        )
    )
    return let(
        sorted_ranges,
        lambda ranges: F.when(F.size(ranges) > 0, mask_ranges(ranges)).otherwise(text),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def span_audit_columns(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build audit columns: a count per base kind, a SHA-256 of the formatted base spans, and all spans formatted."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
