"""Entity resolution for model name variants and for items that appear on multiple forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgelake.functions.stamps import serial_number
from pledgelake.functions.text import empty_to_null, normalize_name
from pledgelake.operators.joins import attach
from pledgelake.operators.linking import link_groups, single_edit_tokens
from pledgelake.plans.prices import MODEL_KEY, normalize_name_keys
from pledgelake.schemas import STAMP_COLUMN
from pledgelake.sources.scratch import materialize

PLACEHOLDER_PHOTO = "no-photo.png"


def cluster_model_spellings(contracts: DataFrame) -> DataFrame:
    """Map each model spelling to the most frequent one in its cluster.

    Spellings within a brand are clustered transitively by single-character edits.
    """
    spelling_counts = (
        normalize_name_keys(contracts)
        .groupBy(*MODEL_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    # Materialize the non-deterministic IDs before use, so recomputation after an executor loss can't change them.
    spellings = materialize(
        spelling_counts.withColumn("id", F.monotonically_increasing_id())
    )
    components = link_groups(
        single_edit_tokens(spellings, "model", scope="brand"), "id", "token"
    )
    clustered = spellings.join(components, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )
    canonical_models = clustered.groupBy("group").agg(
        F.min_by("model", F.struct(-F.col("row_count"), "model")).alias(
            "canonical_model"
        ),
        F.count("*").alias("spellings"),
    )
    return attach(clustered, canonical_models, ["group"]).drop("id", "group")


def resolve_item_ids(contracts: DataFrame) -> DataFrame:
    """Assign an item ID to each form. Forms sharing a photo, or a brand and serial number, resolve to the same item.

    ``item_id`` is the item's minimum form ID, and ``item_forms`` is its form count.
    """
    forms = contracts.filter(F.isnotnull("form_id"))
    photo = F.when(
        ~F.col("picture_url").endswith(PLACEHOLDER_PHOTO), empty_to_null("picture_url")
    )
    serial = F.concat(
        serial_number(F.col(STAMP_COLUMN)), empty_to_null(normalize_name("brand"))
    )
    match_keys = F.array(
        F.concat(F.lit("photo "), photo), F.concat(F.lit("serial "), serial)
    )
    components = link_groups(
        forms.select("form_id", F.explode(match_keys).alias("mark")).dropna(),
        "form_id",
        "mark",
    )
    items = components.groupBy("group").agg(
        F.min("form_id").alias("item_id"), F.count("*").alias("item_forms")
    )
    linked_forms = attach(components, items, ["group"])
    all_forms = (
        forms.select("form_id")
        .distinct()
        .join(linked_forms.drop("group"), "form_id", "left")
    )
    return all_forms.withColumn("item_id", F.coalesce("item_id", "form_id")).fillna(
        1, ["item_forms"]
    )
