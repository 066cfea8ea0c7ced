"""Pack sizes as printed, and prices per kilogram, litre or item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.ranking import grouped_exact_quantiles

# Unit as printed, in lower case: what it measures, and how much of that one unit holds.
UNITS = {
    "g": ("kg", "0.001"),
    "kg": ("kg", "1"),
    "ml": ("litre", "0.001"),
    "l": ("litre", "1"),
    "pints": ("litre", "0.56826125"),
    "pk": ("item", "1"),
}
_SIZE = r"^(?:(\d{1,6})x)?(\d{1,8}(?:\.\d{0,6})?|\.\d{1,6})(" + "|".join(UNITS) + ")$"


def with_pack_content(catalog: DataFrame, size: str = "pack_size") -> DataFrame:
    """``catalog`` with ``measure`` (kg, litre or item) and ``content``, the exact amount in that measure.

    A size is a number and a unit (``500g``), or a count of such packs
    (``4 x 330ml``), in any case and with any white space.  Both columns are
    NULL for another text, a NULL and a size of zero.
    """
    plain = F.lower(F.regexp_replace(size, r"\s", ""))
    count, number, unit = (F.nullif(F.regexp_extract(plain, _SIZE, i), F.lit("")) for i in (1, 2, 3))
    known = F.create_map(*[F.lit(x) for u, (measure, held) in UNITS.items() for x in (u, f"{measure} {held}")])
    parts = F.split(known[unit], " ")
    content = (
        F.coalesce(count, F.lit("1")).cast("decimal(6,0)") * number.cast("decimal(14,6)") * parts[1].cast("decimal(9,8)")
    ).cast("decimal(28,14)")
    sized = catalog.withColumn("content", F.when(content > 0, content))
    return sized.withColumn("measure", F.when(F.col("content").isNotNull(), parts[0]))


def unit_price_ranking(facts: DataFrame, sized: DataFrame) -> DataFrame:
    """Median price per kilogram, litre or item of each product, ranked within category and measure.

    ``facts`` has ``product_name`` and ``price_gbp``, ``sized`` the catalogue
    with its pack contents.  Products without facts or a readable size are
    left out; those without a category form one.
    """
    products = sized.where("content IS NOT NULL").select("product_name", "category", "measure", "content")
    listed = facts.join(products.select("product_name"), "product_name", "left_semi")
    medians = grouped_exact_quantiles(listed, "product_name", "price_gbp", [0.5], ["median"])
    # A median of whole pence is a whole number of half pence, so rounding starts from exact values.
    half_pence = F.round(F.col("median") * 200).cast("decimal(14,0)")
    priced = products.join(medians.select("product_name", half_pence.alias("half_pence")), "product_name")
    rounded = F.expr("(100 * half_pence + content) div (2 * content)")
    order = Window.partitionBy("category", "measure").orderBy("unit_price")
    return priced.select(
        "product_name",
        "category",
        "measure",
        F.col("content").cast("double").alias("quantity"),
        (rounded.cast("decimal(18,0)") / 10000).cast("decimal(14,4)").alias("unit_price"),
    ).withColumn("value_rank", F.rank().over(order))
