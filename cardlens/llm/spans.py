"""Column expressions for text spans: ``struct<start, end>`` in code points, end exclusive."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    decode,
    encode,
    length,
    lit,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    """Build a span struct from start and end offsets."""
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def span_texts(text: Column, spans: Column) -> Column:
    """Extract each span's substring, in time linear in the text length regardless of the number of spans.

    Slicing UTF-8 requires a scan from the start, so the text is first encoded as fixed-width UTF-32.
    """

    def extract_span(utf32: Column, s: Column) -> Column:
        span_bytes = substring(
            utf32,
            (4 * s["start"] + 1).cast("int"),
            (4 * (s["end"] - s["start"])).cast("int"),
        )
        # The decoder strips one leading byte order mark (BOM), so prepend one to preserve any BOM in the text.
        return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

    # Bind the encoded text through a single-element array so it is computed once rather than per span.
    encoded = array(encode(text, "UTF-32"))
    return transform(
        encoded, lambda utf32: transform(spans, lambda s: extract_span(utf32, s))
    )[0]


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each of the sorted, disjoint spans with ``replacement``. Null ``spans`` leaves the text unchanged."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(text)))
    retained_segments = span_texts(text, zip_with(starts, ends, span))
    return when(size(spans) > 0, array_join(retained_segments, replacement)).otherwise(
        text
    )
