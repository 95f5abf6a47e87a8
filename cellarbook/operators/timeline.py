"""The joined revenue rows over time, as spans instead of one copy for each point in time.

Every version of a catalogue row, post or link is part of the state from one time to
another. Joining the spans gives each joined row the span in which it holds, once,
however many times there are; sums over time follow from what begins and what ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.keys import is_missing
from cellarbook.functions.money import EXACT, row_revenue
from cellarbook.operators.cleaning import key_column
from cellarbook.operators.history import catalog_versions, post_versions

SPAN = ["since", "until"]
CENTS = "decimal(38,2)"


def first_time(moment: Column, times: Sequence[int]) -> Column:
    """The first of ``times`` (ascending, epoch microseconds) not before ``moment``; null if there is none.

    The times are those of extracts, so the list stays short however large the tables grow.
    """
    known = F.array(*[F.timestamp_micros(F.lit(t)) for t in times]) if times else F.lit(None).cast("array<timestamp>")
    return F.get(F.filter(known, lambda t: t >= moment), F.lit(0))


def latest_spans(versions: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows with the span (since, until) in which they are their key's latest.

    ``versions`` has the time ``since`` at which each row is first known. A row
    holds until a version that is greater by ``order`` is known; rows of equal order
    hold together, and a row known no earlier than a greater one never holds.
    """
    content = [c for c in versions.columns if c != "since"]
    known = versions.where("since IS NOT NULL")
    rows = known.groupBy(*content).agg(F.min("since").alias("since"))
    # Taken from the versions, not from their distinct rows: so titles and other content are not read for it.
    marks = known.groupBy(key, *order).agg(F.min("since").alias("_known"))
    greater = Window.partitionBy(key).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    ends = marks.select(key, *order, F.min("_known").over(greater).alias("until"))
    return rows.join(ends, [key, *order]).where("until IS NULL OR since < until")


def united_spans(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct ``columns`` with the spans in which at least one row holds them."""
    ends = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")),
    )
    changes = (
        rows.select(*columns, F.explode(ends).alias("e"))
        .where("e.at IS NOT NULL")
        .groupBy(*columns, F.col("e.at").alias("since"))
        .agg(F.sum("e.change").alias("_change"))
    )
    order = Window.partitionBy(*columns).orderBy("since")
    held = changes.withColumn("_held", F.sum("_change").over(order))
    edges = held.where((F.col("_held") == 0) != (F.col("_held") == F.col("_change")))
    return edges.withColumn("until", F.lead("since").over(order)).where("_held > 0").select(*columns, *SPAN)


def merged_spans(erp: DataFrame, links: DataFrame, web: DataFrame, times: Sequence[int], seen: Column | None = None) -> DataFrame:
    """(product_id, id_web, price, total_sales, since, until): the joined rows and when they hold.

    Takes the raw extracts. A row is known from the first of ``times`` not before
    ``seen``, by default its extract time. As at each time the latest state of
    catalogue and posts counts, and all links known by then.
    """
    known = first_time(F.col("extracted_at") if seen is None else seen, times).alias("since")
    # The time known is worked out on the raw rows, which alone have the landing time.
    at = lambda raw, shape: shape(raw.withColumn("since", known))
    catalog = latest_spans(at(erp, lambda raw: catalog_versions(raw, "since")), "product_id", ["extracted_at"])
    posts = latest_spans(at(web, lambda raw: post_versions(raw, "since")), "post_id", ["extracted_at", "post_modified"])
    products = posts.where("sku IS NOT NULL AND post_type = 'product'").withColumnRenamed("sku", "id_web")
    # Titles only tell rows apart, so they go before the join.
    shop = united_spans(products, ["id_web", "total_sales", "post_title"]).drop("post_title")
    pairs = (
        links.where(~is_missing("product_id") & F.col("id_web").isNotNull())
        .groupBy(key_column(links), "id_web")
        .agg(F.min(known).alias("since"))
        .where("since IS NOT NULL")
        .withColumn("until", F.lit(None).cast("timestamp"))
    )
    linked = _overlap(catalog.select("product_id", "price", *SPAN), pairs, "product_id")
    return _overlap(linked, shop, "id_web").select("product_id", "id_web", "price", "total_sales", *SPAN)


def _overlap(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of equal key with the span that both hold, where there is one."""
    other = right.withColumnsRenamed({"since": "_since", "until": "_until"})
    both = left.join(other, key).withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")})
    return both.where("until IS NULL OR since < until").drop("_since", "_until")


def revenue_steps(spans: DataFrame, *keys: str) -> DataFrame:
    """(keys, at, rows, revenue): by how much joined rows and exact revenue of each key change at each time."""
    revenue = F.coalesce(row_revenue("price", "total_sales").cast(EXACT), F.lit(0).cast(EXACT))
    ends = F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("rows"), revenue.alias("revenue")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("rows"), (-revenue).cast(EXACT).alias("revenue")),
    )
    changes = spans.select(*keys, F.inline(ends)).where("at IS NOT NULL")
    steps = changes.groupBy(*keys, "at").agg(F.sum("rows").alias("rows"), F.sum("revenue").cast(EXACT).alias("revenue"))
    # Else the tasks that join the spans also do all that follows by key, and hold the memory of every step at once.
    return steps.repartition(*keys) if keys else steps


def revenue_by_time(spans: DataFrame, times: Sequence[int]) -> DataFrame:
    """(as_of, merged_rows, revenue) at each of ``times``, revenue in cents."""
    steps = revenue_steps(spans)
    spark = spans.sparkSession
    all_times = spark.createDataFrame([(t,) for t in times], "t long").select(F.timestamp_micros("t").alias("as_of"))
    # Both sides have at most one row for each time.
    return (
        all_times.join(steps, F.col("at") <= F.col("as_of"), "left")
        .groupBy("as_of")
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("merged_rows"),
            F.round(F.coalesce(F.sum("revenue"), F.lit(0)), 2).cast("double").alias("revenue"),
        )
    )


def revenue_movements(spans: DataFrame, times: Sequence[int]) -> DataFrame:
    """Product and SKU pairs whose revenue in cents differs from that at the time before."""
    order = Window.partitionBy("product_id", "id_web").orderBy("at")
    after = F.sum("revenue").over(order)
    steps = revenue_steps(spans, "product_id", "id_web").select(
        F.col("at").alias("extracted_at"),
        "product_id",
        "id_web",
        F.round(after - F.col("revenue"), 2).cast(CENTS).alias("before"),
        F.round(after, 2).cast(CENTS).alias("after"),
    )
    first = F.timestamp_micros(F.lit(times[0] if times else 0))
    return steps.where((F.col("extracted_at") > first) & (F.col("before") != F.col("after"))).select(
        "extracted_at",
        "product_id",
        "id_web",
        F.col("before").cast("double").alias("revenue_before"),
        F.col("after").cast("double").alias("revenue_after"),
        (F.col("after") - F.col("before")).cast("double").alias("movement"),
    )


def revenue_corrections(reported: DataFrame, corrected: DataFrame, times: Sequence[int]) -> DataFrame:
    """Pairs whose revenue in cents differs between two histories, for each of ``times`` at which it does."""
    pair = ["product_id", "id_web"]
    none = F.lit(0).cast(EXACT)
    sides = [
        revenue_steps(spans, *pair).select(*pair, "at", *[(F.col("revenue") if n == side else none).alias(n) for n in ("was", "should")])
        for side, spans in (("was", reported), ("should", corrected))
    ]
    order = Window.partitionBy(*pair).orderBy("at")
    total = lambda c: F.round(F.sum(c).over(order), 2).cast(CENTS).alias(c)
    steps = sides[0].union(sides[1]).groupBy(*pair, "at").agg(F.sum("was").alias("was"), F.sum("should").alias("should"))
    stretches = steps.select(*pair, "at", total("was"), total("should"), F.lead("at").over(order).alias("next")).where("was <> should")
    # Only wrong figures are listed for every report that holds them.
    reports = F.filter(
        F.array(*[F.timestamp_micros(F.lit(t)) for t in times]),
        lambda t: (t >= F.col("at")) & (F.col("next").isNull() | (t < F.col("next"))),
    )
    return stretches.select(
        F.explode(reports).alias("report_time"),
        *pair,
        F.col("was").cast("double").alias("revenue_reported"),
        F.col("should").cast("double").alias("revenue_corrected"),
        (F.col("should") - F.col("was")).cast("double").alias("correction"),
    )


def premium_changes(spans: DataFrame, times: Sequence[int]) -> DataFrame:
    """Products whose price status changed since the time before at which they had joined rows.

    Scores use the mean and sample deviation of all joined rows at the same time.
    A product is 'premium' when any of its rows scores above 2, 'ordinary' when it
    has scored rows and none above 2, 'unscored' otherwise. One grouping finds each
    product's rows and greatest price at all times.
    """
    held = [(F.col("since") <= at) & (F.col("until").isNull() | (at < F.col("until"))) for at in (F.timestamp_micros(F.lit(t)) for t in times)]
    if not held:
        return spans.select("product_id", F.col("since").alias("previous_as_of"), F.lit("").alias("previous_status"), F.col("since").alias("as_of"), F.lit("").alias("status")).limit(0)
    price = [F.when(h, F.col("price")) for h in held]
    stats = spans.agg(
        F.array(*[F.struct(F.avg(p).alias("mean"), F.stddev_samp(p).alias("sd"), F.count(p).alias("n")) for p in price]).alias("stats")
    )
    per_product = spans.groupBy("product_id").agg(
        F.array(*[F.struct(F.count_if(h).alias("rows"), F.max(p).alias("greatest")) for h, p in zip(held, price)]).alias("states")
    )

    def status(state: Column, all_rows: Column) -> Column:
        can_score = (all_rows.n >= 2) & (all_rows.sd != 0) & state.greatest.isNotNull()
        score = F.round((state.greatest - all_rows.mean) / all_rows.sd, 9)
        return F.when(~can_score, "unscored").when(score > 2, "premium").otherwise("ordinary")

    at = F.array(*[F.timestamp_micros(F.lit(t)) for t in times])
    noted = F.transform(
        F.arrays_zip("states", "stats", at.alias("at")),
        lambda x: F.struct(x["at"].alias("as_of"), status(x["states"], x["stats"]).alias("status"), x["states"].rows.alias("rows")),
    )
    present = per_product.crossJoin(F.broadcast(stats)).select("product_id", F.filter(noted, lambda x: x.rows > 0).alias("p"))
    changes = F.filter(
        F.transform("p", lambda x, i: F.struct(F.get("p", i - 1).alias("before"), x.alias("now"))),
        lambda x: x.before.status != x.now.status,
    )
    return present.select("product_id", F.explode(changes).alias("c")).select(
        "product_id",
        F.col("c.before.as_of").alias("previous_as_of"),
        F.col("c.before.status").alias("previous_status"),
        F.col("c.now.as_of").alias("as_of"),
        F.col("c.now.status").alias("status"),
    )
