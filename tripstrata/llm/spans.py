"""Text span utilities. Offsets are zero-based code point positions, and the end is exclusive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.frames import evaluate_once

PLACEHOLDER = "[REDACTED]"


def redact_spans(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``placeholder``. Spans may overlap or be unsorted."""
    starts = F.array_sort(spans["start"])
    ends = F.array_sort(spans["end"])
    # With starts and ends sorted independently, the uncovered ranges run from the nth end to the next start.
    gaps = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, F.length(text)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(spans)),
    )
    segments = F.transform(
        retained_gaps,
        lambda gap: text.substr(gap["start"] + 1, gap["end"] - gap["start"]),
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, placeholder)).otherwise(
        text
    )


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Expand the ``document`` struct into top-level columns, replacing its ``text`` field.

    If the struct has an ``n_chars`` field, it is recomputed for rows whose text changed.
    """
    document = F.col("document").withField("text", F.col("changed"))
    document_schema = packed_df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        length = F.expr(
            "if(changed <=> document.text, document.n_chars, length(changed))"
        )
        document = document.withField(
            "n_chars", length.cast(document_schema["n_chars"].dataType)
        )
    return packed_df.select("document", evaluate_once(text).alias("changed")).select(
        F.inline(F.array(document))
    )
