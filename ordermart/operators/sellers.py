"""Sellers as known at a point in time, by their leg of the delivery, and by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import delivery as D
from ordermart.functions.geo import EARTH_RADIUS_KM, haversine_km
from ordermart.functions.numbers import pct
from ordermart.operators.monthly import dated_fact

STAGES = ("approve", "carrier_handoff", "shipping")
#: Sides of the search cubes in km; the last is wider than the earth.
CUBE_SIDES = (50, 400, 3200, 25600)


def seller_on_time_at_purchase(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order and seller: the seller's deliveries known when the order was placed, and the share
    of these that came on time.

    Only deliveries strictly before the purchase count, so the figure is safe to learn from.  Purchases
    and deliveries of a seller are put in one time order.  A large seller's rows are not sorted in
    one place: they are counted within each day, and the days' totals are added up.
    """
    sold = items.select("order_id", "seller_id").distinct().join(
        orders.select("order_id", D.PURCHASED, D.DELIVERED, D.is_delivered().alias("_delivered"),
                      (D.is_late() == 0).alias("_on_time")), "order_id")
    event = lambda at, order_id, known, on_time: [
        "seller_id", F.col(at).alias("at"), order_id.alias("order_id"),
        known.cast("long").alias("known"), on_time.cast("long").alias("on_time")]
    purchases = sold.where(F.col(D.PURCHASED).isNotNull()).select(
        *event(D.PURCHASED, F.col("order_id"), F.lit(0), F.lit(0)))
    deliveries = sold.where("_delivered").select(
        *event(D.DELIVERED, F.lit(None).cast("string"), F.lit(1), F.col("_on_time")))
    events = purchases.unionByName(deliveries).withColumn("day", F.to_date("at"))

    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (events.groupBy("seller_id", "day").agg(F.sum("known").alias("_k"), F.sum("on_time").alias("_o"))
            .select("seller_id", "day", F.sum("_k").over(earlier_days).alias("known_before"),
                    F.sum("_o").over(earlier_days).alias("on_time_before")))
    # At equal times purchases come first, so a delivery at that moment is not yet known.
    same_day = Window.partitionBy("seller_id", "day").orderBy("at", "known").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = events.select("seller_id", "day", "at", "order_id", F.sum("known").over(same_day).alias("known"),
                            F.sum("on_time").over(same_day).alias("on_time"))
    known = F.col("known") + F.coalesce("known_before", F.lit(0))
    on_time = F.col("on_time") + F.coalesce("on_time_before", F.lit(0))
    return (running.where(F.col("order_id").isNotNull()).join(days, ["seller_id", "day"])
            .select("order_id", "seller_id", F.col("at").alias("order_purchase_timestamp"),
                    known.alias("known_deliveries"), pct(on_time, known).alias("on_time_pct")))


def seller_delivery_stage_breakdown(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller state, purchase month and delivery stage: measured orders and mean hours.

    Late orders are shown beside all, to tell whether the seller's leg ('carrier_handoff') or the
    carrier's ('shipping') makes them late.  An order counts once per seller state.
    """
    states = lines.select("order_id", "seller_state").distinct()
    stage = F.explode(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(f"{s}_stage_hours").alias("hours"))
                                for s in STAGES]))
    late = F.col("is_late") == 1
    return (dated_fact(fact).join(states, "order_id")
            .select("seller_state", "month_start", late.alias("late"), stage.alias("s"))
            .groupBy("seller_state", "month_start", F.col("s.stage").alias("stage"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count("s.hours").alias("measured"),
                 F.avg("s.hours").alias("avg_hours"), F.count_if("late").alias("late_orders"),
                 F.avg(F.when(F.col("late"), F.col("s.hours"))).alias("late_avg_hours")))


def _cube(side: int, *shift: int) -> F.Column:
    """The cube of the given side that holds the point, moved by some cubes along x, y and z."""
    return F.struct(*[(F.floor(F.col(axis) / side) + by).alias(axis)
                      for axis, by in zip("xyz", shift or (0, 0, 0))])


def _in_space(points: DataFrame) -> DataFrame:
    """``x, y, z`` in km from the earth's centre, so that no edge of the map needs care."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": F.cos(lat) * F.cos(lng) * EARTH_RADIUS_KM,
                               "y": F.cos(lat) * F.sin(lng) * EARTH_RADIUS_KM,
                               "z": F.sin(lat) * EARTH_RADIUS_KM})


def nearest_sellers_by_zip(customers: DataFrame, sellers: DataFrame, places: DataFrame,
                           top: int = 5) -> DataFrame:
    """The ``top`` sellers nearest to each customer zip prefix, by distance rounded to a metre.

    ``places`` has one point per zip prefix.  Of the sellers of one prefix only the first ``top`` ids
    can be listed, so a crowded prefix costs no more than any other.  Each prefix is compared with
    the sellers in the cubes around its own; if these can't prove the list complete, it is tried
    again with larger cubes.
    """
    finite = lambda c: F.abs(F.col(c)) < float("inf")
    points = _in_space(places.where(finite("lat") & finite("lng")).select("zip_code_prefix", "lat", "lng"))
    first_ids = Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id")
    shops = (sellers.select("seller_id", "seller_zip_code_prefix")
             .withColumn("_n", F.row_number().over(first_ids)).where(F.col("_n") <= top)
             .join(points.withColumnRenamed("zip_code_prefix", "seller_zip_code_prefix"),
                   "seller_zip_code_prefix")
             .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"), "x", "y", "z")
             .checkpoint())
    open_ = (customers.select(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).distinct()
             .join(points, "zip_code_prefix").checkpoint())
    nearest = Window.partitionBy("zip_code_prefix").orderBy("distance_km", "seller_id")
    steps = (-1, 0, 1)
    around = lambda side: F.explode(F.array(*[_cube(side, i, j, k) for i in steps for j in steps for k in steps]))
    found = None
    for side in CUBE_SIDES:
        near = open_.withColumn("cube", around(side)).join(
            shops.select("seller_id", "s_lat", "s_lng", _cube(side).alias("cube")), "cube")
        ranked = (near.select("zip_code_prefix", "seller_id",
                              F.round(haversine_km("lat", "lng", "s_lat", "s_lng"), 3).alias("distance_km"))
                  .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= top))
        if side != CUBE_SIDES[-1]:
            # Whoever is outside the cubes is at least one side away, in a straight line even.
            ranked = ranked.checkpoint()
            sure = (ranked.where((F.col("rank") == top) & (F.col("distance_km") < side - 0.01))
                    .select("zip_code_prefix"))
            ranked = ranked.join(sure, "zip_code_prefix", "left_semi")
            open_ = open_.join(sure, "zip_code_prefix", "left_anti").checkpoint()
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("zip_code_prefix").alias("customer_zip_code_prefix"), "rank", "seller_id",
                        "distance_km")
