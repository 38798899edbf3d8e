"""Record linkage by item description for loans whose contract number matches no form.

Comparing every loan with every form of its model would be quadratic for popular models. Instead, both sides generate
a match key for every sufficiently large subset of fields. Two descriptions match on those fields if and only if they
share that key, and forms are aggregated per key before being matched to loans.

A description has up to 64 match keys, which is too many to shuffle. Every subset contains one of four blocking keys,
so each description is shuffled once per blocking key and only then exploded into match keys within its block.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgelake.functions.choices import constant_array, first_match
from pledgelake.functions.text import strip
from pledgelake.operators.joins import attach, broadcast_if_small, skew_safe_semi_join
from pledgelake.plans.identity import PLACEHOLDER_PHOTO
from pledgelake.plans.prices import MODEL_KEY
from pledgelake.schemas import STAMP_COLUMN
from pledgelake.session import get_parallelism
from pledgelake.sources.scratch import materialize

MATCH_FIELDS = ("size", "color", "hardware", "material", "year", "holodc", "image_url")
MIN_MATCHING_FIELDS = 4
# Any four fields either include the photo or, by the pigeonhole principle, contain one of the three pairs.
BLOCKING_KEYS = (
    ("image_url",),
    ("year", "holodc"),
    ("size", "color"),
    ("hardware", "material"),
)
# Small enough for a task to sort the exploded match keys in memory.
BLOCK_ROWS_PER_TASK = 200_000
SAMPLE_ROWS_PER_TASK = 100
_FORM_TO_FEED_COLUMNS = {
    "product_year": "year",
    STAMP_COLUMN: "holodc",
    "picture_url": "image_url",
}
_MATCH_KEY = [*MODEL_KEY, *MATCH_FIELDS]


def link_loans_to_forms(loans: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find the best-matching forms of the same model for each loan without a form.

    ``agreeing_fields`` is the highest number of matching fields; a match requires at least four. ``best_forms``
    counts the forms tied at that number, and ``form_id`` is set only if the best match is unique.
    """
    contract_numbers = contracts.select(
        F.trim("contract_num").alias("contract_no")
    ).distinct()
    unmatched = materialize(
        _normalize_match_fields(
            loans.join(contract_numbers, "contract_no", "left_anti"), "contract_no"
        )
    )
    forms = _normalize_forms(contracts)

    shared_keys = _find_shared_match_keys(unmatched, forms)
    candidates = shared_keys.groupBy(
        "contract_no", F.bit_count("choice").alias("agreeing_fields")
    ).agg(
        F.sum("steady_forms").alias("steady_forms"),
        F.min("least_form").alias("form_id"),
        F.bit_or(F.when(F.col("some_vary"), F.col("choice")).otherwise(0)).alias(
            "open_fields"
        ),
    )
    top_candidate = F.max(
        F.struct("agreeing_fields", "steady_forms", "form_id", "open_fields")
    )
    best_matches = (
        candidates.groupBy("contract_no")
        .agg(top_candidate.alias("best"))
        .select("contract_no", "best.*")
    )

    lookup_key = F.struct(
        *MODEL_KEY, *_apply_field_mask(F.col("open_fields")), "agreeing_fields"
    )
    linked = unmatched.join(best_matches, "contract_no", "left")
    linked = materialize(
        linked.withColumn(
            "question", F.when(F.col("open_fields") > 0, lookup_key)
        ).drop(*_MATCH_KEY)
    )
    best_form_count = F.zeroifnull("steady_forms") + F.zeroifnull("varying_forms")
    return attach(
        linked, _count_multi_description_forms(linked, forms), ["question"], "left"
    ).select(
        "contract_no",
        F.when(best_form_count == 1, F.col("form_id")).alias("form_id"),
        "agreeing_fields",
        best_form_count.alias("best_forms"),
    )


def _normalize_match_fields(rows: DataFrame, id_col: str) -> DataFrame:
    """Normalize the match fields for comparison. An empty string marks a missing value, which never matches."""

    def normalize_field(name: str) -> Column:
        text = strip(name)
        value = (
            F.when(~text.endswith(PLACEHOLDER_PHOTO), text)
            if name == "image_url"
            else F.upper(text)
        )
        return F.coalesce(value, F.lit("")).alias(name)

    return rows.select(id_col, *map(normalize_field, _MATCH_KEY))


def _normalize_forms(contracts: DataFrame) -> DataFrame:
    """Normalize all form rows and set ``varies`` for forms with more than one distinct description."""
    renamed = contracts.filter(F.isnotnull("form_id")).withColumnsRenamed(
        _FORM_TO_FEED_COLUMNS
    )
    forms = materialize(_normalize_match_fields(renamed, "form_id"))
    description_hash = F.xxhash64(*_MATCH_KEY)
    multi_description_forms = (
        forms.groupBy("form_id")
        .agg((F.min(description_hash) != F.max(description_hash)).alias("varies"))
        .filter("varies")
    )
    return attach(
        forms,
        broadcast_if_small(materialize(multi_description_forms)),
        ["form_id"],
        "left",
    ).fillna(False, "varies")


def _find_shared_match_keys(loans: DataFrame, forms: DataFrame) -> DataFrame:
    """Return each field mask (``choice``) on which a loan matches any form, with form aggregates for that match key.

    Skewed blocks that are too large for one task are shuffled by match key instead, after partial aggregation.
    """
    aggregations = {
        "steady_forms": F.count_if(~F.col("varies")),
        "least_form": F.min("form_id"),
        "some_vary": F.bool_or("varies"),
    }
    combined = loans.unionByName(forms, allowMissingColumns=True)
    row_count = combined.count()
    is_skewed = F.col("block").isin(_crowded_blocks(combined, row_count))
    blocked_loans = _assign_blocks(loans)

    # Spark would size partitions by the shuffled rows, not by the exploded keys. Repartition both sides to the same
    # partition count so that the join preserves it.
    num_partitions = max(
        get_parallelism(combined.sparkSession),
        row_count * len(BLOCKING_KEYS) // BLOCK_ROWS_PER_TASK,
    )
    unskewed_rows = (
        _assign_blocks(combined).filter(~is_skewed).repartition(num_partitions, "block")
    )
    loan_block_ids = (
        blocked_loans.select("block").distinct().repartition(num_partitions, "block")
    )
    candidates = unskewed_rows.join(
        loan_block_ids.hint("shuffle_hash"), "block"
    ).distinct()
    # Including the block avoids another shuffle, and the leading hash lets the sort skip most string comparisons.
    key_window = Window.partitionBy(F.xxhash64(*_MATCH_KEY), "block", *_MATCH_KEY)
    unskewed_matches = _keys(candidates).select(
        "contract_no",
        "choice",
        *(agg.over(key_window).alias(name) for name, agg in aggregations.items()),
    )

    skewed_forms_by_key = _keys(
        _assign_blocks(forms).filter(is_skewed).distinct()
    ).groupBy(*_MATCH_KEY)
    skewed_stats = skewed_forms_by_key.agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    skewed_matches = attach(
        _keys(blocked_loans.filter(is_skewed)), skewed_stats, _MATCH_KEY
    ).select(*unskewed_matches.columns)
    return (
        unskewed_matches.dropna(subset=["contract_no", "least_form"])
        .unionByName(skewed_matches)
        .distinct()
    )


def _count_multi_description_forms(linked: DataFrame, forms: DataFrame) -> DataFrame:
    """Count the multi-description forms matching each lookup key (``question``: description and ``agreeing_fields``).

    A single-description form shares at most one best match key with a loan, so its per-key counts are additive. A
    multi-description form may share several, so these need a distinct count by form ID. It is computed once for all
    loans that match such forms on the same values.
    """
    lookups = _assign_blocks(
        linked.select("question").dropna().distinct().select("question", "question.*")
    )
    loan_keys = (
        _keys(lookups)
        .filter(F.bit_count("choice") == F.col("agreeing_fields"))
        .select("question", *_MATCH_KEY)
    )
    form_keys = _keys(
        skew_safe_semi_join(_assign_blocks(forms.filter("varies")), lookups, "block")
    ).select("form_id", *_MATCH_KEY)
    return (
        attach(form_keys, loan_keys, _MATCH_KEY)
        .groupBy("question")
        .agg(F.count_distinct("form_id").alias("varying_forms"))
    )


def _crowded_blocks(described: DataFrame, rows: int) -> list[int]:
    """Detect skewed blocks that exceed one task's share by sampling. This affects partitioning, never the result."""
    parallelism = get_parallelism(described.sparkSession)
    sample = described.sample(
        min(1.0, SAMPLE_ROWS_PER_TASK * parallelism / max(rows, 1)), seed=0
    )
    block_sizes = _assign_blocks(sample).groupBy("block").count()
    return [
        row.block
        for row in block_sizes.filter(
            F.col("count") > SAMPLE_ROWS_PER_TASK * len(BLOCKING_KEYS)
        ).collect()
    ]


def _assign_blocks(described: DataFrame) -> DataFrame:
    """Explode each description into one row per blocking key (``anchor``) for which it has match keys.

    ``block`` is a hash used only to distribute rows; it does not determine matches.
    """
    empty_mask = sum(
        F.when(F.col(name) == "", _to_bitmask([name])).otherwise(0)
        for name in MATCH_FIELDS
    )
    with_model = described.filter(
        (F.col("brand") != "") & (F.col("model") != "")
    ).withColumn("empty", empty_mask)
    exploded = with_model.withColumn(
        "anchor", F.explode(constant_array(map(_to_bitmask, BLOCKING_KEYS), int))
    )
    block_hash = F.xxhash64(*MODEL_KEY, *_apply_field_mask(F.col("anchor")))
    # All match keys that include the photo belong to the first blocking key, so the others can omit the URL.
    photo = F.when(
        F.col("anchor") == _to_bitmask(["image_url"]), F.col("image_url")
    ).otherwise("")
    return exploded.filter(
        F.exists(_field_masks_for_blocking_key(), _has_masked_fields)
    ).withColumns({"block": block_hash, "image_url": photo})


def _keys(blocks: DataFrame) -> DataFrame:
    """Explode each row into match keys, one per field mask (``choice``) of its blocking key.

    Masks that include an empty field are skipped, and fields outside the mask are blanked.
    """
    exploded = blocks.withColumn(
        "choice", F.explode(_field_masks_for_blocking_key())
    ).filter(_has_masked_fields(F.col("choice")))
    return exploded.select(
        *exploded.drop("anchor", "empty", *MATCH_FIELDS).columns,
        *_apply_field_mask(F.col("choice")),
    )


def _field_masks_for_blocking_key() -> Column:
    """Return the masks of at least ``MIN_MATCHING_FIELDS`` fields for the row's blocking key.

    Each mask is assigned to the first blocking key it contains.
    """
    masks_by_key = {_to_bitmask(blocking_key): [] for blocking_key in BLOCKING_KEYS}
    for mask in range(1 << len(MATCH_FIELDS)):
        if mask.bit_count() >= MIN_MATCHING_FIELDS:
            masks_by_key[
                next(
                    key_mask for key_mask in masks_by_key if mask & key_mask == key_mask
                )
            ].append(mask)
    return first_match(
        (F.col("anchor") == key_mask, constant_array(masks, int))
        for key_mask, masks in masks_by_key.items()
    )


def _has_masked_fields(choice: Column) -> Column:
    return choice.bitwiseAND(F.col("empty")) == 0


def _apply_field_mask(choice: Column) -> list[Column]:
    """Return all match fields, replacing those outside the ``choice`` bitmask with empty strings."""
    return [
        F.when(choice.bitwiseAND(_to_bitmask([name])) != 0, F.col(name))
        .otherwise("")
        .alias(name)
        for name in MATCH_FIELDS
    ]


def _to_bitmask(names: Iterable[str]) -> int:
    """Encode field names as a bitmask with one bit per match field."""
    return sum(1 << MATCH_FIELDS.index(name) for name in names)
