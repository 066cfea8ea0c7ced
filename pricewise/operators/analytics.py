"""Business questions over named facts.

Input everywhere is a *named fact* frame: one row per fact with
``fact_id, date_id, supermarket_id, supermarket_name, store_type,
product_name, price_gbp`` (see ``named_facts``).  Means are taken over
observations, never over stored daily means, because cells differ in size.

Every question first reduces facts with a grouped aggregate (partial
aggregation in each task, so a store holding a third of all rows costs one
row per task in the shuffle).  Windows only ever run over those reduced
tables, partitioned by store or product, never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.dates import week_start, weekday_name, year_month
from pricewise.operators.facts import match_store

def _price() -> Column:
    return F.col("price_gbp")


def _mean(price: Column | None = None) -> Column:
    """Mean price from whole pence, divided once: equal means are equal doubles in any task order."""
    price = _price() if price is None else price
    pence = F.sum((price * 100).cast("long"))
    return F.try_divide(pence, F.count(price)) / 100



def named_facts(clean: DataFrame, stores: DataFrame) -> DataFrame:
    """Facts straight from clean rows: the store match of the fact load plus names.

    Product ids map one to one to clean product names, so grouping by name
    gives the same groups as grouping by id, without joining the product
    dimension.
    """
    return match_store(clean, stores).select(
        "fact_id",
        F.col("raw_date").alias("date_id"),
        "supermarket_id",
        "supermarket_name",
        "store_type",
        "product_name",
        "price_gbp",
    )


def overall_avg_price(facts: DataFrame) -> DataFrame:
    """Headline mean price and fact count."""
    return facts.agg(_mean().alias("avg_price"), F.count(F.lit(1)).alias("obs_count"))


def supermarket_ranking(facts: DataFrame) -> DataFrame:
    """Stores from dearest to cheapest mean price; equal means share a rank."""
    per_store = facts.groupBy("supermarket_name").agg(
        _mean().alias("avg_price"), F.count(F.lit(1)).alias("obs_count")
    )
    w = Window.orderBy(F.col("avg_price").desc())
    return per_store.withColumn("price_rank", F.rank().over(w).cast("int"))


def _cheapest_dearest(member: str, mean: str) -> list[Column]:
    """Aggregates naming the member with the lowest and highest mean; ties to the smallest name."""
    return [
        F.min_by(F.col(member), F.struct(F.col(mean), F.col(member))).alias("_cheap"),
        F.min_by(F.col(member), F.struct(-F.col(mean), F.col(member))).alias("_dear"),
        F.min(mean).alias("_lo"),
        F.max(mean).alias("_hi"),
    ]


def product_comparison(facts: DataFrame) -> DataFrame:
    """Per product: stores with facts, lowest and highest store mean, spread, and who holds them."""
    per = facts.groupBy("product_name", "supermarket_name").agg(_mean().alias("_m"))
    out = per.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("stores"),
        *_cheapest_dearest("supermarket_name", "_m"),
    )
    return out.select(
        "product_name",
        "stores",
        F.col("_lo").alias("lowest_avg"),
        F.col("_hi").alias("highest_avg"),
        (F.col("_hi") - F.col("_lo")).alias("spread"),
        F.col("_cheap").alias("cheapest_store"),
        F.col("_dear").alias("dearest_store"),
    )


def daily_price_trend(facts: DataFrame) -> DataFrame:
    """Mean per store and day, with the change from the store's previous day with facts."""
    per_day = facts.groupBy("supermarket_name", "date_id").agg(
        _mean().alias("avg_price"), F.count(F.lit(1)).alias("obs_count")
    )
    w = Window.partitionBy("supermarket_name").orderBy("date_id")
    return per_day.withColumn("change", F.col("avg_price") - F.lag("avg_price").over(w))


def price_seasonality(facts: DataFrame) -> DataFrame:
    """Mean and count by weekday name and by calendar month, in one grouping-sets pass."""
    keyed = facts.select(
        weekday_name("date_id").alias("_wd"), year_month("date_id").alias("_ym"), "price_gbp"
    )
    grouped = keyed.groupingSets([["_wd"], ["_ym"]], "_wd", "_ym").agg(
        _mean().alias("avg_price"),
        F.count(F.lit(1)).alias("obs_count"),
        F.grouping("_wd").alias("_g_wd"),
    )
    return grouped.select(
        F.when(F.col("_g_wd") == 0, F.lit("weekday")).otherwise(F.lit("month")).alias("grouping"),
        F.when(F.col("_g_wd") == 0, F.col("_wd")).otherwise(F.col("_ym")).alias("period"),
        "avg_price",
        "obs_count",
    )


def supermarket_volatility(facts: DataFrame) -> DataFrame:
    """Per store: days, mean and sample deviation of daily means, and their ratio."""
    daily = facts.groupBy("supermarket_name", "date_id").agg(_mean().alias("_m"))
    per = daily.groupBy("supermarket_name").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("_m").alias("mean_daily"),
        F.stddev_samp("_m").alias("std_daily"),
    )
    return per.withColumn(
        "cv",
        F.when(F.col("mean_daily") != 0, F.col("std_daily") / F.col("mean_daily")),
    )


def category_extremes(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cheapest and dearest store per category by mean price; ties to the smallest name."""
    cat = catalog.select("product_name", "category").filter(F.col("category").isNotNull())
    # Sums per product and store first, so the join sees few rows of a popular product.
    sums = facts.groupBy("product_name", "supermarket_name").agg(
        F.sum((_price() * 100).cast("long")).alias("_pence"), F.count("price_gbp").alias("_n")
    )
    per = (
        sums.join(cat, "product_name", "inner")
        .groupBy("category", "supermarket_name")
        .agg((F.try_divide(F.sum("_pence"), F.sum("_n")) / 100).alias("_m"))
    )
    out = per.groupBy("category").agg(*_cheapest_dearest("supermarket_name", "_m"))
    return out.select(
        "category",
        F.col("_cheap").alias("cheapest_store"),
        F.col("_lo").alias("cheapest_avg"),
        F.col("_dear").alias("dearest_store"),
        F.col("_hi").alias("dearest_avg"),
    )


def store_type_gap(
    facts: DataFrame, low: str = "Discount", high: str = "Superstore"
) -> DataFrame:
    """Per product, over days priced at both store types: mean gap and share of days ``low`` is cheaper."""
    t = F.col("store_type")
    daily = (
        facts.filter(t.isin(low, high))
        .groupBy("product_name", "date_id")
        .agg(
            _mean(F.when(t == low, _price())).alias("_low"),
            _mean(F.when(t == high, _price())).alias("_high"),
        )
        .filter(F.col("_low").isNotNull() & F.col("_high").isNotNull())
    )
    return daily.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("days_both"),
        F.avg(F.col("_high") - F.col("_low")).alias("mean_gap"),
        F.avg(F.when(F.col("_low") < F.col("_high"), 1.0).otherwise(0.0)).alias(
            "share_discount_lower"
        ),
    )


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str) -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k.

    The limit runs first (a top-k per task and one small merge), so the
    numbering window only sees ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def product_fluctuation(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by sample deviation of their daily means (two or more days)."""
    daily = facts.groupBy("product_name", "date_id").agg(_mean().alias("_m"))
    per = (
        daily.groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("days"), F.stddev_samp("_m").alias("std_daily"))
        .filter(F.col("days") >= 2)
    )
    ranked = top_k(per, [F.col("std_daily").desc(), F.col("product_name")], k, "fluctuation_rank")
    return ranked.select("fluctuation_rank", "product_name", "days", "std_daily")


def most_priced_products(facts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products by number of facts; ties by name."""
    per = facts.groupBy("product_name").agg(F.count(F.lit(1)).alias("obs_count"))
    ranked = top_k(per, [F.col("obs_count").desc(), F.col("product_name")], k, "count_rank")
    return ranked.select("count_rank", "product_name", "obs_count")


def _pair_means(facts: DataFrame, extra: list[str]) -> DataFrame:
    """Mean price per (store, product) pair and week; ``extra`` columns are carried as keys."""
    return (
        facts.withColumn("period_start", week_start("date_id"))
        .groupBy(*extra, "supermarket_id", "product_name", "period_start")
        .agg(_mean().alias("_m"))
    )


def _index(pairs: DataFrame, group: list[str]) -> DataFrame:
    """Price index per group and period against the group's earliest period."""
    pair_key = group + ["supermarket_id", "product_name"]
    if group:
        base_period = pairs.groupBy(*group).agg(F.min("period_start").alias("_base"))
        base = pairs.join(base_period, group, "inner").filter(
            F.col("period_start") == F.col("_base")
        )
    else:
        base = pairs.filter(F.col("period_start") == pairs.agg(F.min("period_start")).scalar())
    base = base.select(*pair_key, F.col("_m").alias("_b"))
    joined = pairs.join(base, pair_key, "inner")
    return joined.groupBy(*group, "period_start").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.lit(100.0) * F.sum("_m") / F.sum("_b")).alias("price_index"),
    )


def inflation_index(facts: DataFrame) -> DataFrame:
    """Weekly index: 100 × Σ week means / Σ first-week means over pairs priced in both."""
    return _index(_pair_means(facts, []), []).select("period_start", "pairs", "price_index")


def inflation_by_store_type(facts: DataFrame) -> DataFrame:
    """The weekly index computed separately per store type, each against its own first week."""
    return _index(_pair_means(facts, ["store_type"]), ["store_type"]).select(
        "store_type", "period_start", "pairs", "price_index"
    )


def inflation_contributors(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each product's, store's and category's share of the index change, first week to last.

    Contributions within a dimension add up to the last week's index minus 100.
    """
    pairs = _pair_means(facts, ["supermarket_name"])
    bounds = pairs.agg(F.min("period_start").alias("_first"), F.max("period_start").alias("_last"))
    first = bounds.select("_first").scalar()
    last = bounds.select("_last").scalar()
    key = ["supermarket_id", "supermarket_name", "product_name"]
    common = (
        pairs.groupBy(*key)
        .agg(
            F.max(F.when(F.col("period_start") == first, F.col("_m"))).alias("_b"),
            F.max(F.when(F.col("period_start") == last, F.col("_m"))).alias("_l"),
        )
        .filter(F.col("_b").isNotNull() & F.col("_l").isNotNull())
    )
    total = common.agg(F.sum("_b")).scalar()
    cat = catalog.select("product_name", "category")
    with_cat = common.join(cat, "product_name", "left")
    parts = []
    for dim, col in (
        ("product", "product_name"),
        ("supermarket", "supermarket_name"),
        ("category", "category"),
    ):
        parts.append(
            with_cat.groupBy(F.col(col).alias("group_value"))
            .agg((F.lit(100.0) * F.sum(F.col("_l") - F.col("_b")) / total).alias("contribution"))
            .select(F.lit(dim).alias("dimension"), "group_value", "contribution")
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def completeness(facts: DataFrame) -> DataFrame:
    """Observed ÷ expected (day, store, product) cells per store, product and day.

    Expected cells span every calendar day from the first to the last fact
    date, so days without facts show up with 0 observed cells.  The day list
    is generated from the two bounds, one row per day.
    """
    cells = facts.select("date_id", "supermarket_name", "product_name").distinct()
    stats = facts.agg(
        F.min("date_id").alias("_d0"),
        F.max("date_id").alias("_d1"),
        F.count_distinct("supermarket_name").alias("_s"),
        F.count_distinct("product_name").alias("_p"),
    )
    days = (F.datediff(stats.select("_d1").scalar(), stats.select("_d0").scalar()) + 1).cast("long")
    n_stores = stats.select("_s").scalar()
    n_products = stats.select("_p").scalar()
    per_store = cells.groupBy(F.col("supermarket_name").alias("group_value")).agg(
        F.count(F.lit(1)).alias("observed_cells")
    ).select(
        F.lit("supermarket").alias("dimension"),
        "group_value",
        "observed_cells",
        (days * n_products).alias("expected_cells"),
    )
    per_product = cells.groupBy(F.col("product_name").alias("group_value")).agg(
        F.count(F.lit(1)).alias("observed_cells")
    ).select(
        F.lit("product").alias("dimension"),
        "group_value",
        "observed_cells",
        (days * n_stores).alias("expected_cells"),
    )
    spine = stats.select(
        F.explode(F.sequence(F.col("_d0"), F.col("_d1"))).alias("date_id")
    ).filter(F.col("date_id").isNotNull())
    per_day_seen = cells.groupBy("date_id").agg(F.count(F.lit(1)).alias("observed_cells"))
    per_day = spine.join(per_day_seen, "date_id", "left").select(
        F.lit("day").alias("dimension"),
        F.date_format("date_id", "yyyy-MM-dd").alias("group_value"),
        F.coalesce(F.col("observed_cells"), F.lit(0)).cast("long").alias("observed_cells"),
        (n_stores * n_products).alias("expected_cells"),
    )
    out = per_store.unionByName(per_product).unionByName(per_day)
    return out.select(
        "dimension",
        "group_value",
        F.col("observed_cells").cast("long"),
        F.col("expected_cells").cast("long"),
        (F.col("observed_cells") / F.col("expected_cells")).cast("double").alias("completeness"),
    )


def store_price_position(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like-for-like price position of each store per category and week.

    Each fact is compared with the mean price of the same product in the
    same week over all stores; a store's position is 100 × the mean of those
    ratios over its facts in the category and week (100 = market average,
    below 100 = cheaper).  Facts of products without a catalog category are
    left out.  The product-week means are one row per product and week,
    joined back on both keys, so a popular product is spread over its weeks.
    """
    cat = catalog.select("product_name", "category").filter(F.col("category").isNotNull())
    weekly = facts.join(cat, "product_name", "inner").withColumn("period_start", week_start("date_id"))
    market = weekly.groupBy("product_name", "period_start").agg(_mean().alias("_market"))
    ratios = weekly.join(market, ["product_name", "period_start"]).withColumn(
        "_ratio", _price().cast("double") / F.col("_market")
    )
    return ratios.groupBy("category", "period_start", "supermarket_name").agg(
        F.count(F.lit(1)).alias("obs_count"),
        (F.lit(100.0) * F.avg("_ratio")).alias("price_position"),
    )


def promotion_days(facts: DataFrame) -> DataFrame:
    """Days on which a store sold a product on promotion, not at a lasting lower price.

    A day's price is the mean of its facts in whole pence.  The usual price
    is the lower median of the 14 calendar days before, from three priced
    days at least.  A promotion costs at most 80% of it, and within the next
    7 days a price between 90% and 110% of the same usual price returns.
    """
    # Rounded half up once, from whole pence.
    pence = F.sum((_price() * 100).cast("long")).alias("pence")
    daily = facts.groupBy("supermarket_name", "product_name", "date_id").agg(pence, F.count("*").alias("n"))
    price = (F.expr("(2 * pence + n) div (2 * n)").cast("decimal(10,0)") / 100).cast("decimal(10,2)")
    daily = daily.select("supermarket_name", "product_name", "date_id", price.alias("price"))
    by_day = Window.partitionBy("supermarket_name", "product_name").orderBy(F.unix_date("date_id"))
    before = F.sort_array(F.collect_list("price").over(by_day.rangeBetween(-14, -1)))
    after = F.collect_list(F.struct("date_id", "price")).over(by_day.rangeBetween(1, 7))
    usual = F.when(F.size("_before") >= 3, F.element_at("_before", F.expr("int((size(_before) + 1) div 2)")))
    back = F.filter(
        "_after",
        lambda d: (100 * d.price >= 90 * F.col("usual_price")) & (100 * d.price <= 110 * F.col("usual_price")),
    )
    return (
        daily.withColumn("_before", before)
        .withColumn("_after", after)
        .withColumn("usual_price", usual)
        .filter(100 * F.col("price") <= 80 * F.col("usual_price"))
        .withColumn("return_date", F.array_min(F.transform(back, lambda d: d.date_id)))
        .filter(F.col("return_date").isNotNull())
        .select("supermarket_name", "product_name", "date_id", "price", "usual_price", "return_date")
    )


def price_drop_days(
    facts: DataFrame, drop: float = 0.20, lookback: int = 7, min_history: int = 3
) -> DataFrame:
    """Days when a store prices a product well below its own recent level.

    Per (store, product) and observed day: the daily mean price, and the mean
    of the previous ``lookback`` observed daily means (at least
    ``min_history`` of them).  A drop day has a daily mean at least ``drop``
    below that baseline.  The window runs over daily means per pair, so a
    popular pair holds at most one row per day.
    """
    daily = facts.groupBy("supermarket_name", "product_name", "date_id").agg(
        _mean().alias("avg_price")
    )
    w = (
        Window.partitionBy("supermarket_name", "product_name")
        .orderBy("date_id")
        .rowsBetween(-lookback, -1)
    )
    with_base = daily.withColumn("baseline_price", F.avg("avg_price").over(w)).withColumn(
        "_history", F.count(F.lit(1)).over(w)
    )
    return with_base.filter(
        (F.col("_history") >= min_history)
        & (F.col("avg_price") <= F.lit(1.0 - drop) * F.col("baseline_price"))
    ).select(
        "supermarket_name",
        "product_name",
        "date_id",
        "avg_price",
        "baseline_price",
        (F.lit(100.0) * (1 - F.col("avg_price") / F.col("baseline_price"))).alias("drop_pct"),
    )
