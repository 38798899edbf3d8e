"""Infer the demand segment of each brand-color pair from prices.

The price model's regression estimates a premium for each pair, controlling for other attributes and without using the
palette. The proposed segment is the one with the closest mean premium, excluding the pair itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgelake.models.price_model import fit_attribute_effects, with_model_inputs
from pledgelake.operators.joins import attach_scalar
from pledgelake.plans.mart import SilverModels
from pledgelake.plans.prices import select_deals, normalize_name_keys
from pledgelake.schemas import COLOR_PALETTE, BOOLEAN, YEAR_CODE, extend_schema
from pledgelake.sources.scratch import materialize
from pledgelake.sources.tables import create_local_df
from pledgelake.sources.warehouse import Table, Warehouse

PAIR_COLUMNS = ("brand", "color")
COMPLETED_PALETTE = Table(
    "silver.completed_palette", extend_schema(COLOR_PALETTE, proposed=BOOLEAN)
)


def propose_segments(
    contracts: DataFrame, palette: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each priced brand-color pair with its ``row_count``, ``listed_segment`` and ``proposed_segment``.

    Proposals are leave-one-out, and are null only if the palette lists no other priced pair. Also writes the completed
    palette, in which listed pairs keep their segment and unlisted pairs use the proposed one.
    """
    listed = (
        normalize_name_keys(palette, PAIR_COLUMNS)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.min("color_segment").alias("listed_segment"))
        .dropna()
    )
    pairs = materialize(
        _aggregate_log_premiums(contracts).join(listed, list(PAIR_COLUMNS), "left")
    )

    segments = pairs.dropna().groupBy(F.col("listed_segment").alias("name"))
    segments = segments.agg(
        F.sum("row_count").alias("row_count"),
        F.sum("premium_total").alias("premium_total"),
    )

    def compute_distance(segment: Column) -> Column:
        is_member = F.equal_null(segment["name"], "listed_segment").cast("bigint")
        total, row_count = (
            segment[name] - is_member * F.col(name)
            for name in ("premium_total", "row_count")
        )
        distance = F.abs(
            F.try_divide(total, row_count) - F.col("premium_total") / F.col("row_count")
        )
        return F.when(
            row_count > 0,
            F.struct(distance.alias("apart"), segment["name"].alias("name")),
        )

    with_segments = attach_scalar(
        pairs, "segments", segments.agg(F.collect_list(F.struct(*segments.columns)))
    )
    nearest = F.array_min(F.transform("segments", compute_distance))["name"]
    proposals = with_segments.select(
        *PAIR_COLUMNS, "row_count", "listed_segment", nearest.alias("proposed_segment")
    )

    completed = proposals.drop("listed_segment").join(
        listed, list(PAIR_COLUMNS), "full"
    )
    segment = F.coalesce("listed_segment", "proposed_segment").alias("color_segment")
    warehouse.replace(
        COMPLETED_PALETTE,
        completed.select(
            *PAIR_COLUMNS, segment, F.isnull("listed_segment").alias("proposed")
        ),
    )
    return proposals


def _aggregate_log_premiums(contracts: DataFrame) -> DataFrame:
    """Return each pair's ``row_count`` and its log premium summed over those rows, as an integer scaled by 10,000.

    Fixed-point values allow a pair's contribution to be subtracted from a total without rounding error.
    """
    empty_lookups = (
        create_local_df(contracts.sparkSession, [], schema)
        for schema in (COLOR_PALETTE, YEAR_CODE)
    )
    items = with_model_inputs(
        SilverModels(select_deals(contracts, PAIR_COLUMNS), *empty_lookups).classed
    )
    inputs = F.col("inputs").withField("color", F.to_json(F.struct(*PAIR_COLUMNS)))
    effects = fit_attribute_effects(
        materialize(
            items.select(inputs.alias("inputs"), F.col("actual_price").alias("price"))
        )
    )
    return effects.filter(F.col("feature") == "color").select(
        F.inline(F.array(F.from_json("value", "brand string, color string"))),
        "row_count",
        (
            F.round(F.col("log_value") * 10_000).cast("bigint") * F.col("row_count")
        ).alias("premium_total"),
    )
