"""Zone flow rank: the stationary share of trip flow each zone receives per month.

Per month, zones are the nodes of a directed graph whose edge weights are route
trip counts (same-zone routes are loops). The score solves

    s(z) = (1 - d) / Z + d * ( sum_{u -> z} s(u) * w(u, z) / out(u)
                               + sum_{u without outgoing trips} s(u) / Z ),

with ``sum(s) = 1``, ``d = 0.85`` and ``Z`` the month's zone count: a random
walk that follows trips and restarts uniformly. Each month's graph is bounded
by the zone dimension (at most zones^2 edges), so one task solves it exactly
with a dense linear system; months are solved in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

DAMPING = 0.85
SCORE_SCHEMA = "month STRING, zone STRING, score DOUBLE"


def zone_flow_rank(route_trips: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``month, zone, score`` from ``month, pick_up, drop_off, trips``.

    The per-month solver is defined here so it travels to the workers by value.
    """

    def solve_month(edges: pd.DataFrame) -> pd.DataFrame:
        zones = sorted(set(edges["pick_up"]) | set(edges["drop_off"]))
        index = {z: i for i, z in enumerate(zones)}
        n = len(zones)
        w = np.zeros((n, n))
        np.add.at(
            w,
            (edges["pick_up"].map(index).to_numpy(), edges["drop_off"].map(index).to_numpy()),
            edges["trips"].to_numpy(dtype=float),
        )
        out = w.sum(axis=1)
        transition = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
        dangling = (out == 0).astype(float)
        # s = (1-d)/n + d * (T^T s + (dangling . s) / n)  ->  (I - d T^T - d/n 1 dangling^T) s = (1-d)/n
        a = np.eye(n) - damping * transition.T - (damping / n) * np.outer(np.ones(n), dangling)
        s = np.linalg.solve(a, np.full(n, (1 - damping) / n))
        s = s / s.sum()
        return pd.DataFrame({"month": edges["month"].iloc[0], "zone": zones, "score": s})

    return (
        route_trips.select("month", "pick_up", "drop_off", "trips")
        .groupBy("month")
        .applyInPandas(solve_month, SCORE_SCHEMA)
    )
