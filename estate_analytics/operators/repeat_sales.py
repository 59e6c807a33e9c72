"""Repeat-sales price index (Bailey, Muth and Nourse, 1963).

Comparing sales of the same listing controls for property characteristics. Spark pairs the sales and
aggregates the pairs to one row per district and pair of years. Each district then reduces to a
linear system with one equation per year, whose size does not depend on the number of sales.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.ordering import last_before, with_running_aggregates

INDEX_SCHEMA = (
    "district_id long, year int, base_year int, pair_count long, price_index double"
)


def build_resale_pairs(deals: DataFrame) -> DataFrame:
    """Pair each listing's consecutive dated sales in different years, with their log price ratio."""
    is_valid = F.isnotnull("object_id") & F.isnotnull("date") & (F.col("cost") > 0)
    sale = F.struct(F.year("date").alias("year"), F.log("cost").alias("level"))
    sales = deals.where(is_valid).select("object_id", "date", "id", "cost")
    pairs = with_running_aggregates(
        sales, ["object_id"], ["date", "id"], earlier=last_before(sale)
    ).select(
        "object_id",
        F.col("earlier.year").alias("from_year"),
        sale["year"].alias("to_year"),
        (sale["level"] - F.col("earlier.level")).alias("growth"),
    )
    return pairs.where(F.col("from_year") != F.col("to_year"))


def fit_price_index(pairs: DataFrame) -> DataFrame:
    """Fit a yearly price index to each district's resale pairs by least squares.

    Years are only comparable if a chain of pairs connects them. Each connected component uses its
    earliest year as its ``base_year``, where the index is 100.
    """

    def fit_district(edges: pa.Table) -> pa.Table:
        counts = edges["count"].to_numpy()
        growth = edges["growth"].to_numpy()
        year_pairs = np.stack(
            [edges["from_year"].to_numpy(), edges["to_year"].to_numpy()]
        )
        years, endpoints = np.unique(year_pairs, return_inverse=True)
        weights = np.zeros((len(years), len(years)), np.int64)
        weights[endpoints[0], endpoints[1]] = weights[endpoints[1], endpoints[0]] = (
            counts
        )
        net_growth = np.bincount(endpoints.ravel(), np.concatenate([-growth, growth]))

        year_idx = base_idx = np.arange(len(years))
        while (base_idx[endpoints[0]] != base_idx[endpoints[1]]).any():
            base_idx = np.where(weights > 0, base_idx, base_idx[:, None]).min(axis=1)
        non_base = base_idx != year_idx
        log_levels = np.zeros(len(years))
        normal_matrix = np.diag(weights.sum(axis=1)) - weights
        log_levels[non_base] = np.linalg.solve(
            normal_matrix[np.ix_(non_base, non_base)], net_growth[non_base]
        )
        return pa.table(
            {
                "district_id": pa.repeat(edges["district_id"][0], len(years)),
                "year": years,
                "base_year": years[base_idx],
                "pair_count": weights.sum(axis=1),
                "price_index": 100 * np.exp(log_levels),
            }
        )

    edges = pairs.groupBy("district_id", "from_year", "to_year").agg(
        F.count("*").alias("count"), F.sum("growth").alias("growth")
    )
    return edges.groupBy("district_id").applyInArrow(fit_district, INDEX_SCHEMA)
