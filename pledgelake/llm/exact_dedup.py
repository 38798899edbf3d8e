"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled split points, Spark's external sort makes equal texts adjacent within
a range, and each text is compared in full with the previous one. Equality is never decided by a hash.

The partition key is a text's prefix, then its hash, which separates texts with a common header, then a salt, which
spreads a heavily duplicated text over multiple ranges to avoid skew. A run of equal texts can therefore cross a range
boundary. The first rows of such runs, about two per range, are sorted and compared in a second pass.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import evaluate_once
from pledgelake.llm.documents import nest_row, sanitize_text
from pledgelake.llm.ranges import Splitters
from pledgelake.operators.joins import broadcast_if_small
from pledgelake.session import get_parallelism
from pledgelake.sources.scratch import materialize

Normalizer = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

_ID_ORDER = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
_LEADING_BYTES = 16
_UNSALTED_DIGITS = 2 * _LEADING_BYTES + 16


def fold_ascii_case(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def exact_duplicates(
    docs: DataFrame, normalize: Normalizer = fold_ascii_case, keep: Keep = "smallest"
) -> DataFrame:
    """Group duplicate texts and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row.

    Texts are duplicates if they are identical after ``normalize``; null and empty texts form one group. Exactly one row
    per group is kept, even with ties on the smallest or largest id. A null id is kept only if the group has no other.
    """
    normalized = docs.select("doc_id", normalize(sanitize_text()).alias("text"))
    flagged = _flag_duplicates(normalized, lambda text: text, keep).select(
        "row.doc_id",
        "range",
        "place",
        "opens_run",
        "border",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("opens_run") & F.isnotnull("border"), F.col("content")).alias(
            "content"
        ),
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_runs = flagged.withColumn(
        "run", _last_run_start("range", "place", "doc_id").over(running_window)
    )
    with_runs = materialize(
        with_runs.withColumn(
            "run_size", F.count("*").over(Window.partitionBy("range", "run.place"))
        )
    )

    run_starts = with_runs.filter(F.isnotnull("content")).select(
        "border", "content", "doc_id", "run", "run_size"
    )
    running_window = (
        Window.partitionBy("border")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_runs = (
        _flag_run_starts(run_starts, "border", _ID_ORDER[keep]("doc_id"))
        .withColumn("first", _last_run_start("place", "doc_id").over(running_window))
        .select(
            "run",
            F.col("first.doc_id").alias("joint_id"),
            F.sum("run_size")
            .over(Window.partitionBy("border", "first.place"))
            .alias("joint_size"),
            F.col("opens_run").alias("leads"),
        )
    )
    return with_runs.join(
        broadcast_if_small(materialize(merged_runs)), "run", "left"
    ).select(
        "doc_id",
        F.coalesce("joint_id", "run.doc_id").alias("keep_id"),
        F.coalesce("joint_size", "run_size").alias("group_size"),
        (F.col("opens_run") & F.coalesce("leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = fold_ascii_case, keep: Keep = "smallest"
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps. Full rows are sorted, so the texts are shuffled only once."""
    run_starts = materialize(
        _flag_duplicates(docs, normalize, keep)
        .filter("opens_run")
        .select("row", "border")
    )
    boundary_rows = run_starts.filter(F.isnotnull("border")).withColumn(
        "content", _normalized_content(normalize)
    )
    deduplicated = _flag_run_starts(
        boundary_rows, "border", _ID_ORDER[keep]("row.doc_id")
    ).filter("opens_run")
    return (
        run_starts.filter(F.isnull("border"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _flag_duplicates(docs: DataFrame, normalize: Normalizer, keep: Keep) -> DataFrame:
    """Return each ``row`` with its ``range``, normalised ``content``, row number ``place`` and ``opens_run`` flag.

    ``border`` is the unsalted key if the text may have duplicates in an adjacent range, and null otherwise.
    """

    def build_partition_key(content: Column) -> Column:
        prefix = F.rpad(
            F.hex(F.substring(content, 1, _LEADING_BYTES)), 2 * _LEADING_BYTES, "0"
        )
        hashes = (F.xxhash64(content), F.xxhash64("row.doc_id", "origin"))
        return F.concat(prefix, *(F.lpad(F.hex(value), 16, "0") for value in hashes))

    nested = nest_row(docs, origin=F.spark_partition_id())
    key = evaluate_once(_normalized_content(normalize), build_partition_key)
    splitters = Splitters.sample(nested, key)
    with_range = nested.select("row", key.alias("key")).withColumn(
        "range", splitters.range_of(F.col("key"))
    )

    unsalted_key, *bounds = (
        F.substring(salted_key, 1, _UNSALTED_DIGITS)
        for salted_key in (
            F.col("key"),
            splitters.at(F.col("range") - 1),
            splitters.at(F.col("range")),
        )
    )
    partitioned = with_range.select(
        "row", "range", F.when(unsalted_key.isin(*bounds), unsalted_key).alias("border")
    )
    partitioned = partitioned.repartition(
        get_parallelism(docs.sparkSession), "range"
    ).withColumn("content", _normalized_content(normalize))
    return _flag_run_starts(partitioned, "range", _ID_ORDER[keep]("row.doc_id"))


def _normalized_content(normalize: Normalizer) -> Column:
    return evaluate_once(sanitize_text("row.text"), normalize).cast("binary")


def _flag_run_starts(df: DataFrame, partition_col: str, id_order: Column) -> DataFrame:
    """Sort each partition by ``content``, adding the row number ``place`` and ``opens_run`` where content changes."""
    window_spec = Window.partitionBy(partition_col).orderBy("content", id_order)
    is_run_start = ~F.equal_null(F.lag("content").over(window_spec), "content")
    return df.withColumns(
        {"place": F.row_number().over(window_spec), "opens_run": is_run_start}
    )


def _last_run_start(*columns: str) -> Column:
    return F.last(F.when(F.col("opens_run"), F.struct(*columns)), ignorenulls=True)
