"""Product records: business rules and the product as it reads back after the wire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.rounding import round2, wire_float
from railyard.functions.times import iso_timestamp
from railyard.operators.upsert import beside

DISCOUNTED = "ELECTRONICS"
DISCOUNT_FACTOR = 0.9
PRODUCT_FIELDS = ["id", "name", "category", "price", "last_updated"]


def discounted_price(price: Column, category: Column, match: str = DISCOUNTED,
                     factor: float = DISCOUNT_FACTOR) -> Column:
    """Matching (already upper-cased) categories get ``price * factor`` rounded to 2 places."""
    return F.when(category == F.lit(match), round2(price * F.lit(factor))).otherwise(price)


def transform_products(df: DataFrame) -> DataFrame:
    """Upper-case the category, then discount electronics by 10%.

    Applied once per record: applying it twice would discount twice.
    """
    upper = F.upper(F.col("category"))
    return df.withColumns({
        "category": upper,
        "price": discounted_price(F.col("price").cast("double"), upper),
    })


def wire_rows(table: DataFrame) -> DataFrame:
    """Product rows as a consumer decodes them: float-precision price, ISO text time."""
    return table.select(
        "id", "name", "category",
        wire_float(F.col("price")).alias("price"),
        iso_timestamp(F.col("last_updated")).alias("last_updated"),
    )


def unsendable_reason(df: DataFrame) -> Column:
    """Why a product row cannot be framed: an id outside 32 bits or a null field."""
    out_of_range = (F.col("id") < F.lit(-(1 << 31))) | (F.col("id") > F.lit((1 << 31) - 1))
    nulls = None
    for c in PRODUCT_FIELDS:
        nulls = F.col(c).isNull() if nulls is None else nulls | F.col(c).isNull()
    return F.when(out_of_range, F.lit("id out of range")).when(nulls, F.lit("null field"))


def price_periods(versions: DataFrame, seq: list[str]) -> DataFrame:
    """One row per product and period of unchanged price, from its versions.

    versions has ``id``, ``price`` and ``valid_from``, none of them null; of
    versions with one time the greatest ``seq`` counts.  ``valid_to`` is the
    start of the next period, null for the last.
    """
    single = versions.groupBy("id", "valid_from").agg(F.max_by("price", F.struct(*seq)).alias("price"))
    changed = (beside(single, "id", "valid_from", "price", "_previous", before=True)
               .where(F.col("_previous").isNull() | (F.col("price") != F.col("_previous"))))
    return beside(changed, "id", "valid_from", "valid_from", "valid_to", before=False).select("id", "price", "valid_from", "valid_to")
