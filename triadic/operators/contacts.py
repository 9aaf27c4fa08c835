"""Measures of a contact log ``(src, dst, seen_at)`` that depend on when contacts happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triadic.operators.exact import triangles
from triadic.session import materialize, stored

# Accounts with more rows than this are spread over many tasks.
BUSY_ROWS = 100_000
PATTERNS = ("030T", "030C", "120D", "120U", "120C", "210", "300")


def contact_pairs(log: DataFrame) -> DataFrame:
    """``(src, dst, seen_at)``: rows with two different ends, smaller id first."""
    s, d = F.col("src"), F.col("dst")
    return log.where(s.isNotNull() & d.isNotNull() & (s != d)).select(F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"), "seen_at")


def degrees_at_contact(log: DataFrame) -> DataFrame:
    """``log`` with ``src_degree`` and ``dst_degree``: each account's distinct contacts before the row's ``seen_at``.

    A degree is null where the account is.  Every row stays one row.  An
    account's first contacts are counted in one running sum with its rows, so
    each row is shuffled once per end.  Accounts with more than ``BUSY_ROWS``
    rows are summed hour by hour, by many tasks, and get the total of their
    earlier hours.
    """
    first = contact_pairs(log).groupBy("src", "dst").agg(F.min("seen_at").alias("seen_at"))
    gained = first.select(F.explode(F.array("src", "dst")).alias("id"), "seen_at", F.lit(1).alias("gained"))
    rows_of = log.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    # There are at most 2 * rows / BUSY_ROWS of them.
    busy = materialize(rows_of.where((F.col("n") > BUSY_ROWS) & F.col("id").isNotNull()).select("id", F.lit(True).alias("busy")))
    out = log
    for end in ("src", "dst"):
        rows = out.withColumn("gained", F.lit(0)).unionByName(gained.withColumnRenamed("id", end), allowMissingColumns=True)
        # Rows without an account are spread by hour too.
        apart = F.col("busy").isNotNull() | F.col(end).isNull()
        rows = rows.join(F.broadcast(busy.withColumnRenamed("id", end)), end, "left").withColumn(
            "hour", F.when(apart, F.date_trunc("hour", "seen_at"))).drop("busy")
        earlier = Window.partitionBy(end, "hour").orderBy(F.unix_micros("seen_at")).rangeBetween(Window.unboundedPreceding, -1)
        counted = rows.withColumn("so_far", F.coalesce(F.sum("gained").over(earlier), F.lit(0))).where("gained = 0")
        if not busy.isEmpty():
            hours = rows.where(F.col("hour").isNotNull() & F.col(end).isNotNull()).groupBy(end, "hour").agg(F.sum("gained").alias("n"))
            before = Window.partitionBy(end).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
            counted = counted.join(hours.select(end, "hour", F.sum("n").over(before).alias("in_hours")), [end, "hour"], "left").withColumn(
                "so_far", F.col("so_far") + F.coalesce("in_hours", F.lit(0)))
        out = counted.select(*out.columns, F.when(F.col(end).isNotNull() & F.col("seen_at").isNotNull(), F.col("so_far")).alias(f"{end}_degree"))
    return out


def trios_within(log: DataFrame, hours: int = 168) -> DataFrame:
    """``(a, b, c, first_at)``: trios whose three pairs all had a contact within ``hours``, and when that was first so.

    Every pair's contacts are one list, which is looked up for the three sides
    of each triangle.  Within the row, they are put in order of time.  At each of
    them, the latest contact of each pair so far is the best partner, so no
    combinations are tried.
    """
    contacts = stored(contact_pairs(log).groupBy("src", "dst").agg(F.collect_set("seen_at").alias("times")), "contacts")
    t = F.sort_array(F.array("a", "b", "c"))
    found = triangles(contacts.select("src", "dst")).select(*[t[i].alias("abc"[i]) for i in range(3)])
    sides = ("ab", "ac", "bc")
    for side in sides:
        found = found.join(contacts.toDF(*side, side), list(side))
    timed = F.array_sort(F.concat(*[F.arrays_zip(F.col(side).alias("at"), F.array_repeat(F.lit(side), F.size(side)).alias("side")) for side in sides]))
    never = F.lit("0001-01-01 00:00:00").cast("timestamp")

    def met(state: Column, contact: Column) -> Column:
        latest = {side: F.when(contact["side"] == side, contact["at"]).otherwise(state[side]) for side in sides}
        close = F.least(*latest.values()) >= contact["at"] - F.expr(f"INTERVAL {hours} HOURS")
        return F.struct(*[at.alias(side) for side, at in latest.items()],
                        F.coalesce(state["first_at"], F.when(close, contact["at"])).alias("first_at"))

    start = F.struct(*[never.alias(side) for side in sides], F.lit(None).cast("timestamp").alias("first_at"))
    return found.select("a", "b", "c", F.aggregate(timed, start, met)["first_at"].alias("first_at")).where("first_at IS NOT NULL")


def rolling_contacts(log: DataFrame, days: int = 7, precision: int = 12) -> DataFrame:
    """``(day, id, n_contacts)``: estimated distinct contacts over the last ``days`` days, for each day on which an account is active.

    The log is read once, into one mergeable sketch per account and day, which
    is written as a table.  With ``2**precision`` registers the standard error
    is 1.6%; small numbers are nearly exact.
    """
    pairs = contact_pairs(log).select(F.to_date("seen_at").alias("day"), F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("id"), F.col("src").alias("other")))))
    daily = stored(pairs.groupBy("day", "id").agg(F.hll_sketch_agg("other", precision).alias("sketch")), "daily-contacts")
    counted = daily.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "id", "sketch")
    return counted.join(daily.select("day", "id"), ["day", "id"], "left_semi").groupBy("day", "id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_contacts"))


def triangle_patterns(log: DataFrame) -> DataFrame:
    """``(pattern, n_triangles)``: triangles by who contacts whom, one row for each of ``PATTERNS``.

    The names are those of the triad census: ``030C`` is a circle and ``030T``
    has an account that both others follow; with one mutual pair, the third
    account contacts both (``120D``), is contacted by both (``120U``), or one of
    each (``120C``); ``210`` and ``300`` have two and three mutual pairs.
    """
    up = F.col("src") < F.col("dst")
    arrows = log.where("src <> dst").groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.struct(F.bool_or(up).alias("up"), F.bool_or(~up).alias("down")).alias("arrow"))

    def goes(one: str, other: str) -> Column:
        value = F.col("v_" + "".join(sorted(one + other)))
        return F.when(F.col(one) < F.col(other), value["up"]).otherwise(value["down"])

    def leaving(corner: str) -> Column:
        return sum(goes(corner, other).cast("int") for other in "abc" if other != corner)

    mutual = {pair: F.col(f"v_{pair}")["up"] & F.col(f"v_{pair}")["down"] for pair in ("ab", "ac", "bc")}
    n_mutual = sum(m.cast("int") for m in mutual.values())
    third = F.when(mutual["ab"], leaving("c")).when(mutual["ac"], leaving("b")).otherwise(leaving("a"))
    circle = (leaving("a") == 1) & (leaving("b") == 1) & (leaving("c") == 1)
    pattern = (F.when(n_mutual == 3, "300").when(n_mutual == 2, "210").when(n_mutual == 0, F.when(circle, "030C").otherwise("030T"))
               .when(third == 2, "120D").when(third == 0, "120U").otherwise("120C"))
    counted = triangles(arrows, value_col="arrow").groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("n_triangles"))
    names = log.sparkSession.createDataFrame([(p,) for p in PATTERNS], "pattern string")
    return names.join(counted, "pattern", "left").select("pattern", F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"))
