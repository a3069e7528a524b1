"""Analyses of sales over time, customers and products.

Inputs are enriched or valid lines in exact types.  Windows here run over
aggregated rows (one per country-month, product-year, customer-day, ...), so
a window partition is bounded by the calendar or the catalogue, never by
the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import month_start
from tillroll.functions.money import sales_value
from tillroll.operators.clean import known
from tillroll.operators.modes import group_mode
from tillroll.operators.ranking import exact_quantiles, with_position
from tillroll.session import stored

# Customer fill sources that name the buyer of the line itself.
DIRECT_SOURCES = ("own", "invoice")


def _month_index(col) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def direct_customer_lines(filled: DataFrame) -> DataFrame:
    """Lines whose customer is their own or their invoice's (no global fill)."""
    return filled.where(F.col("CustomerSource").isin(*DIRECT_SOURCES))


def monthly_trend(enriched: DataFrame, by=("Country",)) -> DataFrame:
    """Monthly sales per group and the change from the previous calendar month."""
    lines = known(enriched, *by, "Year", "Month")
    per = lines.groupBy(*by, "Year", "Month").agg(F.sum(sales_value()).alias("sales"))
    idx = F.col("Year") * 12 + F.col("Month")
    w = Window.partitionBy(*by).orderBy(idx).rangeBetween(-1, -1)
    prev = F.sum("sales").over(w)
    return per.select(*by, "Year", "Month", "sales", prev.alias("prev_sales"),
                      (F.col("sales") - prev).alias("change"))


def time_profile(enriched: DataFrame) -> DataFrame:
    """Lines and sales per weekday (Sunday = 1) and hour of day."""
    lines = enriched.where(F.col("InvoiceDate").isNotNull())
    return lines.groupBy(F.dayofweek("InvoiceDate").alias("DayOfWeek"),
                         F.hour("InvoiceDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(sales_value()).alias("sales"))


def seasonal_forecast(enriched: DataFrame, by: str = "StockCode", horizon: int = 3) -> DataFrame:
    """Mean quantity of the same calendar month over the span, per product.

    The span runs from the first to the last month of the lines.  Months
    without lines count as zero, so the mean is the product's quantity in
    months with that number divided by how many span months have it; it is
    null when the span has no such month.  No month grid is materialised.
    """
    lines = known(enriched, by, "InvoiceDate")
    idx = _month_index(F.col("InvoiceDate"))
    bounds = lines.agg(F.min(idx).alias("lo"), F.max(idx).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    per_num = lines.groupBy(by, F.month("InvoiceDate").alias("_mnum")).agg(
        F.sum(F.col("Quantity").cast("bigint")).alias("_qty"))
    products = lines.select(by).distinct()
    steps = products.select(by, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target = hi + F.col("horizon")
    mnum = (target % 12) + 1
    span = hi - lo + 1
    offset = F.pmod(target - lo, F.lit(12))
    months_with_num = F.when(offset < span, F.floor((span - offset - 1) / 12) + 1).otherwise(0)
    joined = steps.withColumn("_mnum", mnum).join(per_num, [by, "_mnum"], "left")
    forecast = F.when(months_with_num > 0,
                      F.coalesce(F.col("_qty"), F.lit(0)).cast("double") / months_with_num)
    month = F.make_date(F.floor(target / 12).cast("int"), mnum.cast("int"), F.lit(1))
    return joined.select(by, F.col("horizon").cast("int").alias("horizon"),
                         month.alias("forecast_month"), forecast.alias("forecast_quantity"))


def customer_activity(filled: DataFrame) -> DataFrame:
    """Lines, invoices, quantity, sales, first and last purchase per customer.

    Lines given the global fallback customer are left out so the busiest
    customer is not inflated.
    """
    lines = direct_customer_lines(filled)
    return lines.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.sum(sales_value()).alias("sales"),
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"))


def product_frequency(valid: DataFrame) -> DataFrame:
    """Lines, distinct invoices and quantity per product."""
    lines = valid.where(F.col("StockCode").isNotNull())
    return lines.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"))


def baskets(valid: DataFrame) -> DataFrame:
    """The distinct products of every invoice: InvoiceNo, StockCode."""
    return stored(known(valid, "InvoiceNo", "StockCode").select("InvoiceNo", "StockCode").distinct(), "baskets")


def product_pairs(valid: DataFrame, min_invoices: int = 2, max_basket: int = 500) -> DataFrame:
    """Pairs of products on at least ``min_invoices`` common invoices (see ``basket_pairs``)."""
    return basket_pairs(baskets(valid), min_invoices, max_basket)


def basket_pairs(bought: DataFrame, min_invoices: int = 2, max_basket: int = 500,
                 groups: DataFrame | None = None) -> DataFrame:
    """Pairs of products in at least ``min_invoices`` common baskets.

    ``bought`` has distinct (invoice, product) rows.  Invoices with more than
    ``max_basket`` products are skipped, found by counting first, so no
    oversized basket is ever gathered.  A pair can only reach
    ``min_invoices`` if both products do, so rarer products are left out.
    Products get dense ids in StockCode order (a catalogue-sized table,
    numbered without a single-task window), each kept invoice collects its
    sorted ids (at most ``max_basket``) and emits every pair as one 64-bit
    key with array functions.  That replaces a self-join of the lines, and
    the pair counts combine map-side on a fixed-width key.

    With ``groups`` (node, label), pairs of products of the same group are
    left out; a product without a group is one of its own.
    """
    sizes = bought.groupBy("InvoiceNo").agg(F.count(F.lit(1)).alias("_size"))
    kept = bought.join(sizes.where(F.col("_size") <= max_basket).select("InvoiceNo"),
                       "InvoiceNo", "left_semi")
    support = kept.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_baskets"))
    ids = with_position(support.where(F.col("_baskets") >= min_invoices).select("StockCode"),
                        [F.col("StockCode").asc()], "_id")
    named = ids.withColumnRenamed("StockCode", "_code")
    slots = F.col("_items")
    if groups is None:
        item = F.col("_id")
        keys = F.transform(slots, lambda x, i: F.transform(
            F.slice(slots, i + 2, F.lit(max_basket)), lambda y: F.shiftleft(x, 32) + y))
    else:
        heads = groups.join(ids, F.col("label") == F.col("StockCode")).select("node", F.col("_id").alias("_head"))
        named = named.join(heads, F.col("_code") == F.col("node"), "left").select(
            "_code", "_id", F.coalesce("_head", "_id").alias("_group"))
        item = F.struct("_id", "_group")
        keys = F.transform(slots, lambda x, i: F.transform(
            F.filter(F.slice(slots, i + 2, F.lit(max_basket)), lambda y: y["_group"] != x["_group"]),
            lambda y: F.shiftleft(x["_id"], 32) + y["_id"]))
    coded = kept.join(named, F.col("StockCode") == F.col("_code"))
    items = coded.groupBy("InvoiceNo").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    if groups is not None:
        items = items.where(F.exists(slots, lambda x: x["_group"] != slots[0]["_group"]))
    counted = (items.select(F.explode(F.flatten(keys)).alias("_k")).groupBy("_k")
               .agg(F.count(F.lit(1)).alias("invoices")).where(F.col("invoices") >= min_invoices))
    a = ids.select(F.col("_id").alias("_a"), F.col("StockCode").alias("product_a"))
    b = ids.select(F.col("_id").alias("_b"), F.col("StockCode").alias("product_b"))
    decoded = counted.select(F.shiftright("_k", 32).alias("_a"),
                             F.col("_k").bitwiseAND(F.lit(0xFFFFFFFF)).alias("_b"), "invoices")
    return decoded.join(a, "_a").join(b, "_b").select("product_a", "product_b", "invoices")


def invoice_summary(enriched: DataFrame) -> DataFrame:
    """Lines, products, quantity, value, usual customer and time per invoice.

    Both sides of the final join are aggregated by InvoiceNo, so they are
    already partitioned alike and the join adds no shuffle.
    """
    lines = enriched.where(F.col("InvoiceNo").isNotNull())
    totals = lines.groupBy("InvoiceNo").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("StockCode").alias("products"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"),
        F.sum(sales_value()).alias("value"),
        F.min("InvoiceDate").alias("invoice_time"))
    buyer = group_mode(lines, "CustomerID", ["InvoiceNo"]).select("InvoiceNo", "CustomerID")
    return totals.join(buyer, "InvoiceNo", "left").select(
        "InvoiceNo", "lines", "products", "quantity", "value", "CustomerID", "invoice_time")


def distribution(valid: DataFrame, cols=("Quantity", "UnitPrice"), below: float = 10) -> DataFrame:
    """Exact min, quartiles, max and share below a threshold per column.

    Quantiles interpolate linearly between neighbours.  The exact
    percentile keeps one counter per distinct value (merged map-side), and
    quantities and prices take few distinct values however many lines
    there are; ``ranking.exact_quantiles`` is the fully distributed variant
    for values that are nearly all distinct.
    """
    long = valid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
        for c in cols])).alias("p")).select("p.*").where(F.col("v").isNotNull())
    q = F.percentile("v", F.array(*[F.lit(x) for x in (0.0, 0.25, 0.5, 0.75, 1.0)]))
    agg = long.groupBy("column_name").agg(
        q.alias("_q"), F.avg(F.when(F.col("v") < below, 1.0).otherwise(0.0)).alias("share_below"))
    return agg.select("column_name", *[F.col("_q")[i].alias(n) for i, n in
                                       enumerate(("min", "q1", "median", "q3", "max"))],
                      "share_below")


def yearly_growth(enriched: DataFrame, by: str = "StockCode") -> DataFrame:
    """Sales per product and year, the previous year's sales and the growth."""
    lines = known(enriched, by, "Year")
    per = lines.groupBy(by, "Year").agg(F.sum(sales_value()).alias("sales"))
    w = Window.partitionBy(by).orderBy("Year").rangeBetween(-1, -1)
    prev = F.sum("sales").over(w)
    growth = F.try_divide(F.col("sales").cast("double"), prev.cast("double")) - 1
    return per.select(by, "Year", "sales", prev.alias("prev_sales"), growth.alias("growth"))


def _customer_months(filled: DataFrame) -> DataFrame:
    lines = known(direct_customer_lines(filled), "InvoiceDate")
    return lines.select("CustomerID", month_start(F.col("InvoiceDate")).alias("month")).distinct()


def cohort_retention(filled: DataFrame) -> DataFrame:
    """Active customers of each first-purchase cohort in each later month."""
    active = stored(_customer_months(filled), "customer-months")  # read three times
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort_month").cast("int")
    per = (active.join(first, "CustomerID")
           .groupBy("cohort_month", since.alias("months_since"))
           .agg(F.count(F.lit(1)).alias("active")))
    out = per.join(sizes, "cohort_month")
    return out.select("cohort_month", "months_since", "cohort_size", "active",
                      (F.col("active") / F.col("cohort_size")).alias("retention"))


def new_vs_returning(filled: DataFrame) -> DataFrame:
    """Active, first-time and returning customers per month."""
    active = stored(_customer_months(filled), "customer-months")  # read twice
    first = active.groupBy("CustomerID").agg(F.min("month").alias("_first"))
    per = active.join(first, "CustomerID").groupBy("month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("month") == F.col("_first")).alias("new_customers"))
    return per.withColumn("returning", F.col("customers") - F.col("new_customers"))


def repeat_purchase_rate(filled: DataFrame) -> DataFrame:
    """Per product: buyers, buyers on two or more invoices, and their share."""
    lines = known(direct_customer_lines(filled), "StockCode", "InvoiceNo")
    per_buyer = (lines.select("StockCode", "CustomerID", "InvoiceNo").distinct()
                 .groupBy("StockCode", "CustomerID").agg(F.count(F.lit(1)).alias("_inv")))
    out = per_buyer.groupBy("StockCode").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_inv") >= 2).alias("repeat_buyers"))
    return out.withColumn("rate", F.col("repeat_buyers") / F.col("buyers"))


def return_rates(typed: DataFrame) -> DataFrame:
    """Per product: quantity sold on valid lines, quantity cancelled, and the rate."""
    lines = typed.where(F.col("StockCode").isNotNull())
    is_sale = (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)
    is_return = F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0)
    out = lines.groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(is_sale, F.col("Quantity").cast("bigint"))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(is_return, -F.col("Quantity").cast("bigint"))), F.lit(0))
        .alias("returned"))
    out = out.where((F.col("sold") > 0) | (F.col("returned") > 0))
    return out.withColumn("return_rate", F.when(
        F.col("sold") != 0, F.col("returned") / F.col("sold")))


SALE_STRUCT = "struct<t:timestamp_ntz,inv:string,idx:bigint>"


def match_cancellations(typed: DataFrame, valid: DataFrame) -> DataFrame:
    """Each cancellation line with the latest earlier sale of the same product
    to the same customer (an as-of join).

    Sales are first cut to the (customer, product) keys that have a
    cancellation.  The search is split by calendar month so that a hot key
    is spread over many window partitions: within a month an ordered window
    carries the latest sale forward, and the best sale of all earlier
    months comes from a per-month maximum carried along a window over
    months, which holds one row per month.  Ties go to the later time, then
    the larger InvoiceNo, then the larger index.
    """
    key = ["CustomerID", "StockCode"]
    cancels = (typed.where(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0))
               .where(F.col("CustomerID").isNotNull() & F.col("StockCode").isNotNull()
                      & F.col("InvoiceDate").isNotNull())
               .select(*key, "InvoiceDate", "InvoiceNo", "index"))
    sales = (known(valid, *key, "InvoiceDate").select(*key, "InvoiceDate", "InvoiceNo", "index")
             .join(cancels.select(*key).distinct(), key, "left_semi"))
    sale_struct = F.struct(F.col("InvoiceDate").alias("t"), F.col("InvoiceNo").alias("inv"),
                           F.col("index").alias("idx"))
    events = (sales.select(*key, "InvoiceDate", "InvoiceNo", "index", F.lit(0).alias("_kind"),
                           sale_struct.alias("_sale"))
              .unionByName(cancels.select(*key, "InvoiceDate", "InvoiceNo", "index",
                                          F.lit(1).alias("_kind"),
                                          F.lit(None).cast(SALE_STRUCT).alias("_sale")))
              .withColumn("_m", _month_index(F.col("InvoiceDate"))))
    within = Window.partitionBy(*key, "_m").orderBy(
        "InvoiceDate", "_kind", "InvoiceNo", "index").rowsBetween(Window.unboundedPreceding, 0)
    marked = events.withColumn("_in_month", F.last("_sale", ignorenulls=True).over(within))
    best_month = sales.groupBy(*key, _month_index(F.col("InvoiceDate")).alias("_m")).agg(
        F.max(sale_struct).alias("_best"))
    months = (cancels.select(*key, _month_index(F.col("InvoiceDate")).alias("_m"))
              .unionByName(best_month.select(*key, "_m")).distinct()
              .join(best_month, key + ["_m"], "left"))
    earlier = Window.partitionBy(*key).orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    carried = months.withColumn("_before", F.max("_best").over(earlier)).select(*key, "_m", "_before")
    found = (marked.where(F.col("_kind") == 1).join(carried, key + ["_m"], "left")
             .withColumn("_match", F.coalesce("_in_month", "_before")))
    minutes = F.timestamp_diff("MINUTE", F.col("_match.t"), F.col("InvoiceDate"))
    return found.select(
        F.col("index").alias("cancel_index"), F.col("InvoiceNo").alias("cancel_invoice"),
        "StockCode", "CustomerID", F.col("_match.inv").alias("matched_invoice"),
        F.col("_match.idx").alias("matched_index"),
        minutes.cast("bigint").alias("minutes_before"))


def price_history(valid: DataFrame) -> DataFrame:
    """Every price a product sold at, first and last seen, and its order."""
    lines = known(valid, "StockCode", "InvoiceDate")
    per = lines.groupBy("StockCode", "UnitPrice").agg(
        F.min("InvoiceDate").alias("first_seen"), F.max("InvoiceDate").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("Quantity").cast("bigint")).alias("quantity"))
    w = Window.partitionBy("StockCode").orderBy("first_seen", "UnitPrice")
    return per.withColumn("price_order", F.row_number().over(w))


def basket_size_by_month(invoices: DataFrame) -> DataFrame:
    """Invoices, mean lines, mean and median value per month of invoice time.

    Invoice values are nearly all distinct, so the exact median is read
    from distributed positions rather than from a per-month value buffer.
    """
    src = (invoices.where(F.col("invoice_time").isNotNull())
           .withColumn("month", month_start(F.col("invoice_time"))))
    means = src.groupBy("month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.avg("lines").alias("mean_lines"),
        F.avg(F.col("value").cast("double")).alias("mean_value"))
    medians = exact_quantiles(src, ["month"], "value", {"median_value": 0.5})
    return means.join(medians, "month").select(
        "month", "invoices", "mean_lines", "mean_value", "median_value")


def daily_running_total(enriched: DataFrame) -> DataFrame:
    """Sales per day and the running total since the start of its year."""
    lines = enriched.where(F.col("InvoiceDate").isNotNull())
    per = lines.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(sales_value()).alias("sales"))
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("year_to_date", F.sum("sales").over(w))


def moving_average(enriched: DataFrame, by=("Country",), days: int = 7) -> DataFrame:
    """Daily sales per group and the trailing ``days``-day average, gaps as zero."""
    lines = known(enriched, "InvoiceDate", *by)
    per = lines.groupBy(*by, F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(sales_value()).alias("sales"))
    w = Window.partitionBy(*by).orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return per.withColumn("avg_7d", F.sum("sales").over(w).cast("double") / days)


def purchase_gaps(filled: DataFrame) -> DataFrame:
    """Per customer with two or more purchase days: count, mean and longest gap."""
    days = (known(direct_customer_lines(filled), "InvoiceDate")
            .select("CustomerID", F.to_date("InvoiceDate").alias("d")).distinct())
    w = Window.partitionBy("CustomerID").orderBy("d")
    gaps = days.withColumn("_gap", F.datediff("d", F.lag("d").over(w)))
    out = gaps.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.datediff(F.max("d"), F.min("d")).alias("_span"),
        F.max("_gap").alias("max_gap_days"))
    out = out.where(F.col("purchase_days") >= 2)
    return out.select("CustomerID", "purchase_days",
                      (F.col("_span") / (F.col("purchase_days") - 1)).alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int"))


def slow_movers(enriched: DataFrame, quiet_days: int = 90) -> DataFrame:
    """Products whose last sale is more than ``quiet_days`` before the data's last day."""
    lines = known(enriched, "StockCode", "InvoiceDate")
    last_day = lines.agg(F.to_date(F.max("InvoiceDate"))).scalar()
    per = lines.groupBy("StockCode").agg(
        F.max("InvoiceDate").alias("last_sale"), F.sum(sales_value()).alias("lifetime_sales"))
    days_since = F.datediff(last_day, F.to_date("last_sale"))
    return (per.withColumn("days_since", days_since).where(F.col("days_since") > quiet_days)
            .select("StockCode", "last_sale", "days_since", "lifetime_sales"))


def late_arrivals(typed: DataFrame, listing: DataFrame, min_months: int = 2) -> DataFrame:
    """Per landed file: lines, dated lines, lines of invoices at least
    ``min_months`` calendar months older than the file, earliest invoice."""
    files = listing.select(F.col("file_path").alias("source_file"), "modified_at")
    lines = typed.join(files, "source_file")
    gap = _month_index(F.col("modified_at")) - _month_index(F.col("InvoiceDate"))
    return lines.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("InvoiceDate").alias("dated_lines"),
        F.count_if(F.col("InvoiceDate").isNotNull() & (gap >= min_months)).alias("late_lines"),
        F.min("InvoiceDate").alias("earliest_invoice"))


def price_outliers(valid: DataFrame, factor: float = 3.0) -> DataFrame:
    """Lines priced more than ``factor`` times above or below the product median.

    The exact median keeps one counter per distinct price of a product
    (merged map-side), bounded by the product's price points, not its lines.
    """
    lines = valid.where(F.col("StockCode").isNotNull())
    medians = lines.groupBy("StockCode").agg(
        F.percentile(F.col("UnitPrice").cast("double"), F.lit(0.5)).alias("median_price"))
    price = F.col("UnitPrice").cast("double")
    out = lines.join(medians, "StockCode").where(
        (price > F.col("median_price") * factor) | (price < F.col("median_price") / factor))
    return out.select("index", "StockCode", price.alias("UnitPrice"), "median_price",
                      (price / F.col("median_price")).alias("ratio"))


def returns_by_month(typed: DataFrame, by: str = "Country") -> DataFrame:
    """Cancellation lines, quantity and value returned per group and month.

    A return is a line of a ``C`` invoice with a negative quantity; its
    value counts when the unit price is known.
    """
    lines = (typed.where(F.col("InvoiceNo").startswith("C") & (F.col("Quantity") < 0))
             .where(F.col(by).isNotNull() & F.col("InvoiceDate").isNotNull()))
    return lines.groupBy(by, month_start(F.col("InvoiceDate")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(-F.col("Quantity").cast("bigint")).alias("returned_quantity"),
        F.coalesce(F.sum(-sales_value()), F.lit(0)).alias("returned_value"))


def restatements(valid: DataFrame, files: DataFrame) -> DataFrame:
    """How each month's sales grew as files landed: one row per month of sale and month of landing.

    ``files`` are the loaded files with the time they were modified.  sales_to_date adds up
    a month's sales over the months of landing; complete_share is its share of all that
    has landed for the month, so the last one is 1.
    """
    landed = files.select(F.col("file_path").alias("source_file"), month_start(F.col("modified_at")).alias("landed_month"))
    per = (known(valid, "InvoiceDate").join(landed, "source_file")
           .groupBy(month_start(F.col("InvoiceDate")).alias("month"), "landed_month")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum(sales_value()).alias("added_sales")))
    month = Window.partitionBy("month")  # one row per month of landing
    so_far = F.sum("added_sales").over(month.orderBy("landed_month").rowsBetween(Window.unboundedPreceding, 0))
    return per.select("month", "landed_month", "lines", "added_sales", so_far.alias("sales_to_date"),
                      (so_far.cast("double") / F.sum("added_sales").over(month).cast("double")).alias("complete_share"))
