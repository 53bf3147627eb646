"""Next-month route demand forecast from each route's monthly trips.

Over all accepted months (or the ``window`` latest calendar months), each
route's trips (0 in an accepted month without the route; months without a
batch are left out of the fit) get a least-squares line over the month index.
The forecast for the following month is that line's value, floored at 0, and
routes are ranked by it (ties share a rank).

The fit needs only per-route sums of ``y`` and ``x * y`` over the months the
route is present, plus sums over the accepted months that are the same for
every route, so no route x month grid is built and the work is one
aggregation over route counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routewise.functions.months import month_index
from routewise.operators.ranking import rank_by


FORECAST_SCHEMA = (
    "month STRING, pick_up STRING, drop_off STRING, forecast_trips DOUBLE, forecast_rank INT, "
    "months_fitted INT, last_trips BIGINT"
)


def _label(idx: int) -> str:
    return f"{(idx - 1) // 12:04d}-{(idx - 1) % 12 + 1:02d}"


def route_demand_forecast(route_trips: DataFrame, accepted_months: list[str], window: int | None = None) -> DataFrame:
    """``month`` (forecast month), route, ``forecast_trips``, ``forecast_rank``, ``months_fitted``, ``last_trips``.

    ``accepted_months`` lists the accepted batch months (one label each); the
    constants of the fit are computed from them on the driver. The trend is fitted
    over the whole history, so every route ever seen has a forecast; ``window``
    fits only the latest months and leaves out routes without a trip in them.
    """
    idx = sorted({int(m[:4]) * 12 + int(m[5:7]) for m in accepted_months})
    if not idx:
        # Nothing accepted: an empty forecast with the usual columns.
        return route_trips.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    latest = idx[-1]
    # Months are counted back from the latest (0, -1, ...), which keeps the sums small.
    fit = [x - latest for x in idx if window is None or x > latest - window]
    n, sx, sxx = len(fit), float(sum(fit)), float(sum(x * x for x in fit))
    x = month_index(F.col("month")) - F.lit(latest)
    per_route = (
        route_trips.where(x.isin(fit))
        .groupBy("pick_up", "drop_off")
        .agg(
            F.sum("trips").cast("double").alias("sy"),
            F.sum(x * F.col("trips")).cast("double").alias("sxy"),
            F.sum(F.when(x == 0, F.col("trips")).otherwise(0)).cast("long").alias("last_trips"),
        )
    )
    denom = n * sxx - sx * sx
    slope = (F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    forecast = F.greatest(intercept + slope * F.lit(1.0), F.lit(0.0))
    out = per_route.select(
        F.lit(_label(latest + 1)).alias("month"),
        "pick_up",
        "drop_off",
        forecast.alias("forecast_trips"),
        F.lit(n).alias("months_fitted"),
        "last_trips",
    )
    return rank_by(out, ["month"], "forecast_trips", "forecast_rank").select(
        "month", "pick_up", "drop_off", "forecast_trips", "forecast_rank", "months_fitted", "last_trips"
    )
