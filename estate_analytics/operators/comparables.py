"""Find the sales nearest in area to each offered listing, without a cross join per segment.

Within a segment, a level is a distinct area that has sales, and a query point (``is_spot``) is a
distinct area that has offers. Both are sorted into one index, and each query point scans a few
levels on either side. At most ``count`` sales of any listing can matter, so keeping the top
``2 * count`` per level or query point leaves enough after an offer's own sales are excluded.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.functions.conditions import is_true
from estate_analytics.functions.numeric import round_float_error
from estate_analytics.operators.joins import skew_join, join_listings
from estate_analytics.operators.ordering import sum_before, with_running_aggregates
from estate_analytics.sources.scratch import ScratchDir, checkpointed

SEGMENT_KEY = ("district_id", "type_id", "rooms")
SEARCH_KEY = (*SEGMENT_KEY, "square")
LEVEL_KEY = (*SEGMENT_KEY, "level")


def find_nearest_sales(
    offers: DataFrame, deals: DataFrame, listings: DataFrame, count: int
) -> DataFrame:
    """Return each offer's ``object_id`` and ``square`` with the nearest sales of other listings."""
    sales = join_listings(
        _get_latest_deals(deals, ["object_id"], count), listings, *SEARCH_KEY
    )
    sale_struct = F.struct("date", "id", "object_id", "cost", "square")
    levels = (
        _get_latest_deals(sales, SEARCH_KEY, 2 * count)
        .groupBy(*SEARCH_KEY)
        .agg(F.collect_list(sale_struct).alias("sales"))
    )
    with ScratchDir(offers.sparkSession) as scratch:
        query_points = (
            offers.select(*SEARCH_KEY).distinct().withColumn("is_spot", F.lit(True))
        )
        area_index = scratch.keep(levels.join(query_points, list(SEARCH_KEY), "full"))
        levels_below = sum_before(F.col("sales").isNotNull().cast("long"))
        area_index = scratch.keep(
            with_running_aggregates(
                area_index, SEGMENT_KEY, ["square"], place=levels_below
            ).fillna(0, "place")
        )
        nearest = checkpointed(_search_nearest_levels(area_index, 2 * count, scratch))

    joined = skew_join(
        offers.select("id", *SEARCH_KEY), nearest, SEARCH_KEY, "inner", bulky=True
    )
    other_sales = F.filter(
        "nearest", lambda candidate: candidate["sale"]["object_id"] != F.col("id")
    )
    ranked = joined.select("id", "square", F.posexplode(F.slice(other_sales, 1, count)))
    return ranked.select(
        F.col("id").alias("object_id"),
        "square",
        (F.col("pos") + 1).alias("rank"),
        F.col("col.sale.id").alias("deal_id"),
        F.abs("col.closeness").alias("area_gap"),
        F.col("col.sale.cost").alias("sale_price"),
        F.col("col.sale.square").alias("sold_square"),
    )


def _get_latest_deals(
    deals: DataFrame, partition_by: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` deals per group. Spark applies the limit per task, pre-shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(F.desc("date"), F.desc("id"))
    )
    return (
        deals.withColumn("turn", row_number).where(F.col("turn") <= count).drop("turn")
    )


def _search_nearest_levels(
    area_index: DataFrame, count: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ``nearest`` sales for each query point, closest first.

    Distances are rounded, so levels outside the search radius can tie. If a query point's outermost
    level is as close as its last selected sale, it is searched again with a larger radius.
    """
    levels = area_index.where(F.col("sales").isNotNull()).select(
        *SEGMENT_KEY, "place", "sales"
    )
    levels = levels.withColumnRenamed("place", "level")

    def with_closeness(sale: Column) -> Column:
        distance = round_float_error(F.abs(sale["square"] - F.col("square")), 6)
        return F.struct((-distance).alias("closeness"), sale.alias("sale"))

    pending = area_index.where("is_spot")
    radius = count + 1
    results = []
    while True:
        bounds = F.col("place") - radius, F.col("place") + radius - 1
        probes = pending.select(
            *SEARCH_KEY, "place", F.explode(F.sequence(*bounds)).alias("level")
        )
        candidates = skew_join(
            probes, levels, LEVEL_KEY, "inner", spread_by=["square"], bulky=True
        )
        candidates = candidates.withColumn(
            "sales", F.transform("sales", with_closeness)
        )
        top_sales = F.slice(
            F.sort_array(F.flatten(F.collect_list("sales")), asc=False), 1, count
        )
        boundary_closeness = F.max(
            F.when(F.col("level").isin(*bounds), F.col("sales")[0]["closeness"])
        )
        matches = candidates.groupBy(*SEARCH_KEY, "place").agg(
            top_sales.alias("nearest"), boundary_closeness.alias("edge")
        )
        matches = scratch.keep(matches)
        may_tie = is_true(F.col("edge") >= F.element_at("nearest", -1)["closeness"])
        results.append(matches.where(~may_tie).select(*SEARCH_KEY, "nearest"))
        pending = matches.where(may_tie)
        radius = 4 * radius
        if pending.isEmpty():
            return reduce(DataFrame.union, results)
