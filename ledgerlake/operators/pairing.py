"""One-to-one pairs of the closest events of two sides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import shared_dir


def microseconds(at: Column) -> Column:
    """A timestamp without time zone as microseconds since 1970, whatever the session's time zone."""
    seconds = F.datediff(at, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), at) * 1_000_000).cast("long")


def _choices(rows: DataFrame, on: list[str], within: int) -> DataFrame:
    """For each side and moment, the moment of the other side that it would pair with first.

    ``only_first`` marks moments with two others equally far away: then only the smallest id is sure.
    """
    moments = rows.groupBy(*on, "at", "is_left").agg(F.min("id").alias("first"))
    # Each moment also visits the neighbouring stretches of time, so a busy group is split by time.
    zone = F.floor(F.col("at") / within)
    spread = moments.withColumn("zone", F.explode(F.array(zone - 1, zone, zone + 1)))
    in_zone = Window.partitionBy(*on, "zone").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def nearest(pick, order: Column) -> Column:
        seen = {left: pick(F.when(F.col("is_left") == left, F.struct("at", "first"))).over(in_zone.orderBy(order))
                for left in (True, False)}
        return F.when(F.col("is_left"), seen[False]).otherwise(seen[True])

    both = spread.withColumns({"earlier": nearest(F.max, F.asc("at")), "later": nearest(F.min, F.desc("at"))}).where(
        F.col("zone") == zone)
    back, ahead = F.col("at") - F.col("earlier.at"), F.col("later.at") - F.col("at")
    gaps = both.withColumns({"back": F.when(back <= within, back), "ahead": F.when(ahead <= within, ahead)}).where(
        "back IS NOT NULL OR ahead IS NOT NULL")
    goes_back = F.expr("ahead IS NULL OR back < ahead OR (back = ahead AND earlier.first <= later.first)")
    return gaps.select(*on, "at", "is_left", F.when(goes_back, F.col("earlier.at")).otherwise(F.col("later.at")).alias("to"),
                       F.expr("coalesce(back = ahead AND back > 0, false)").alias("only_first"))


def _sure_pairs(rows: DataFrame, choices: DataFrame, on: list[str]) -> DataFrame:
    """Pairs that choose each other: the first with the first, the second with the second and so on."""
    numbered = rows.withColumn("nth", F.row_number().over(Window.partitionBy(*on, "at", "is_left").orderBy("id")))
    chosen = numbered.join(choices, [*on, "at", "is_left"]).where("nth = 1 OR NOT only_first")
    left = chosen.where("is_left").select(*on, "nth", F.col("at").alias("left_at"), F.col("to").alias("right_at"),
                                          F.col("id").alias("left_id"), F.col("time").alias("left_time"))
    right = chosen.where("NOT is_left").select(*on, "nth", F.col("to").alias("left_at"), F.col("at").alias("right_at"),
                                               F.col("id").alias("right_id"))
    return left.join(right, [*on, "nth", "left_at", "right_at"]).select("left_id", "left_time", "right_id")


def closest_pairs(events: DataFrame, on: list[str], within: int) -> DataFrame:
    """Pair events of the left and the right side, each at most once, closest first.

    ``events`` has the columns of ``on``, ``is_left``, ``id`` (unique on its side) and ``time`` (timestamp
    without time zone).  Two events can pair if ``on`` agrees and they are at most ``within`` seconds apart.
    Pairs are taken by distance, then left id, then right id, unless one of the two is taken already.
    Returns left_id, left_time and right_id.

    Instead of ranking all possible pairs, every round pairs events that are each other's first choice,
    which that order would pair, too.  Events without a possible partner leave, and rounds end when none
    is left.  Rounds are checkpointed in the shared folder.
    """
    shared_dir(events.sparkSession)
    open_ = events.select(*on, "is_left", "id", "time", microseconds(F.col("time")).alias("at"))
    found = []
    while True:
        choices = _choices(open_, on, within * 1_000_000).checkpoint()
        if choices.isEmpty():
            break
        found.append(_sure_pairs(open_, choices, on).checkpoint())
        taken = found[-1].select(F.explode(F.array(
            F.struct(F.lit(True).alias("is_left"), F.col("left_id").alias("id")),
            F.struct(F.lit(False).alias("is_left"), F.col("right_id").alias("id")))).alias("t")).select("t.*")
        open_ = open_.join(choices.select(*on, "at", "is_left"), [*on, "at", "is_left"], "left_semi").join(
            taken, ["is_left", "id"], "left_anti").checkpoint()
    if not found:
        return events.where("false").select(F.col("id").alias("left_id"), F.col("time").alias("left_time"),
                                            F.col("id").alias("right_id"))
    return reduce(DataFrame.unionByName, found)
