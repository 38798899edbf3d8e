"""Line-level deduplication of passages repeated across the corpus, such as menus, footers and quotations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import evaluate_once
from pledgelake.llm.documents import (
    nest_row,
    document_key,
    positions,
    concat_slice,
    unnest_row,
    sanitize_text,
)
from pledgelake.operators.joins import attach
from pledgelake.sources.scratch import materialize


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove from each row's ``text`` every sliding window of lines that occurred earlier in the corpus.

    A window is ``window_size`` consecutive lines, split on line feeds and compared by a 128-bit hash without
    normalisation. Its first occurrence is the earliest in the document with the smallest id. Lines in a later
    occurrence are removed even if they also belong to a first occurrence. Shorter documents have no windows, and
    whitespace-only windows are ignored. If all lines of a document are removed, it is kept with an empty text.

    Rows with the same id and text are treated as one document and get the same result. Different texts with the same
    id are ordered by their hash.

    Three columns are added or replaced. ``n_lines`` and ``removed_lines`` count lines of the original text, and
    ``removed_spans`` lists the merged line ranges removed, from zero-based ``start`` to ``end`` (exclusive).
    """
    if window_size < 1:
        raise ValueError("a window has at least one line")
    keyed_docs = nest_row(docs, document=document_key())
    duplicates = _find_duplicate_windows(
        materialize(_hash_line_windows(keyed_docs, window_size))
    )
    # Force a sort-merge join: the spans grow with the corpus, and a run on a sample should use the full-scale plan.
    with_spans = keyed_docs.join(
        materialize(_merge_spans(duplicates, window_size)).hint("merge"),
        "document",
        "left",
    )
    lines = F.col("lines")
    spans = F.coalesce("spans", F.array())
    return unnest_row(
        with_spans.withColumn("lines", _split_lines()),
        text=F.array_join(_lines_outside_spans(lines, spans), "\n"),
        n_lines=F.size(lines),
        removed_lines=F.aggregate(
            spans, F.lit(0), lambda total, span: total + span["end"] - span["start"]
        ),
        removed_spans=spans,
    )


def _split_lines() -> Column:
    return F.split(sanitize_text("row.text"), "\n")


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window with its ``document``, first ``line``, and ``high`` and ``low`` hash halves."""

    def build_windows(lines: Column) -> Column:
        starts = positions(F.lit(0), F.size(lines) - window_size + 1)
        return F.transform(
            starts, lambda start: concat_slice(lines, start, window_size, "\n")
        )

    windows = docs.select(
        "document",
        F.posexplode(evaluate_once(_split_lines(), build_windows)).alias(
            "line", "passage"
        ),
    )
    hash_cols = (
        F.xxhash64(F.lit(name), "passage").alias(name) for name in ("high", "low")
    )
    return windows.filter(F.col("passage").rlike(r"\S")).select(
        "document", "line", *hash_cols
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. Map-side aggregation reduces hot keys before the shuffle."""
    position = F.struct("document", "line")
    hash_stats = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    repeated = hash_stats.filter(F.col("occurrences") > 1).drop("occurrences")
    return (
        attach(windows, repeated, ["high", "low"])
        .filter(position != F.col("first"))
        .select("document", "line")
    )


def _merge_spans(windows: DataFrame, window_size: int) -> DataFrame:
    """Merge overlapping or adjacent windows into sorted ``spans`` for each ``document``."""
    by_line = Window.partitionBy("document").orderBy("line")
    has_gap = F.col("line") > F.lag("line").over(by_line) + window_size
    with_span_id = (
        windows.distinct()
        .withColumn("gap", has_gap)
        .withColumn("span", F.count_if("gap").over(by_line))
    )
    bounds = F.struct(
        F.min("line").alias("start"), (F.max("line") + window_size).alias("end")
    )
    spans = with_span_id.groupBy("document", "span").agg(bounds.alias("bounds"))
    return spans.groupBy("document").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any of the sorted spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    return F.transform(
        F.flatten(F.zip_with(starts, ends, positions)), lambda index: lines[index]
    )
