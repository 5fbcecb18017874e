"""Token pricing and cost calculation.

Prices are configuration: a small table with four prices per million tokens for each version.
Cost is linear in tokens, so summaries sum the tokens first and then price the totals, which
makes the result independent of row order.
"""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from turnmart.operators.joins import broadcast_if_small
from turnmart.schema import TOKEN_COUNTS

TOKENS_PER_PRICE = 1_000_000


class Prices(NamedTuple):
    """Prices per million tokens for one graph version."""

    graph_prompt: float
    graph_completion: float
    eval_prompt: float
    eval_completion: float


# Prices for the two released versions, used unless overridden.
DEFAULT_PRICES = {
    "i1.0.0": Prices(0.4, 1.6, 0.4, 1.6),
    "i1.0.1": Prices(0.15, 0.6, 0.04, 0.15),
}


def create_price_table(
    spark: SparkSession, prices: Mapping[str, Prices] = DEFAULT_PRICES
) -> DataFrame:
    """Create a price lookup table with one row per graph version."""
    columns = {"graph_version": pa.array(list(prices), pa.string())}
    for token_type in TOKEN_COUNTS:
        unit_prices = [
            getattr(version_prices, token_type) for version_prices in prices.values()
        ]
        columns[f"{token_type}_price"] = pa.array(unit_prices, pa.float64())
    return spark.createDataFrame(pa.table(columns))


def with_prices(
    df: DataFrame, prices: DataFrame | None, how: str = "left"
) -> DataFrame:
    """Join aggregated rows to the prices of their exact version. There is no fallback price."""
    prices = create_price_table(df.sparkSession) if prices is None else prices
    return df.join(prices, "graph_version", how)


def with_turn_prices(turns: DataFrame, prices: DataFrame | None) -> DataFrame:
    """Join turns to prices, broadcasting them if small to avoid a skewed shuffle on version."""
    prices = create_price_table(turns.sparkSession) if prices is None else prices
    return with_prices(turns, broadcast_if_small(prices))


def cost(token_types: Iterable[str] = TOKEN_COUNTS) -> Column:
    """Return the token cost of a priced row, or null if any count or price is missing."""
    amounts = (
        col(TOKEN_COUNTS[token_type]) * col(f"{token_type}_price")
        for token_type in token_types
    )
    return reduce(add, amounts) / TOKENS_PER_PRICE


def is_metered() -> Column:
    """Return whether a turn has all four token counts required to compute its cost."""
    return reduce(
        and_, (col(count_col).isNotNull() for count_col in TOKEN_COUNTS.values())
    )


def metered_token_aggregates() -> list[Column]:
    """Return aggregates for ``metered_turns`` and their four token sums, named after the inputs."""
    metered = is_metered()
    totals = (
        F.sum(when(metered, col(count_col).cast("double"))).alias(count_col)
        for count_col in TOKEN_COUNTS.values()
    )
    return [count_if(metered).alias("metered_turns"), *totals]
