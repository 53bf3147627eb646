"""Approximate summaries stay inside their error bounds; the flow score matches power iteration."""

from __future__ import annotations

import math
from collections import defaultdict

from routewise.plans import reports as P
from routewise.operators.flow import zone_flow_rank


def exact_counts(spark, folder):
    return {(r.month, r.pick_up, r.drop_off): r.trips for r in P.route_trip_counts(spark, folder).collect()}


def month_totals(counts):
    n = defaultdict(int)
    for (m, _, _), c in counts.items():
        n[m] += c
    return n


def test_count_min_never_undercounts(spark, odd_dir):
    exact = exact_counts(spark, odd_dir)
    n = month_totals(exact)
    est = {(r.month, r.pick_up, r.drop_off): r.est_trips for r in P.approx_route_counts(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    over = defaultdict(int)
    for k, c in exact.items():
        assert est[k] >= c
        if est[k] > c + 0.001 * n[k[0]]:
            over[k[0]] += 1
    routes = defaultdict(int)
    for m, _, _ in exact:
        routes[m] += 1
    assert all(over[m] <= 0.01 * routes[m] for m in routes)


def test_top_routes_and_distinct_estimates(spark, sf_small):
    exact = exact_counts(spark, sf_small)
    n = month_totals(exact)
    by_month = defaultdict(list)
    for (m, pu, do), c in exact.items():
        by_month[m].append(((pu, do), c))
    top = defaultdict(dict)
    for r in P.approx_top_routes(spark, sf_small).collect():
        top[r.month][(r.pick_up, r.drop_off)] = r.est_trips
    for m, routes in by_month.items():
        counts = sorted((c for _, c in routes), reverse=True)
        assert len(top[m]) == min(20, len(routes))
        kth = counts[min(20, len(counts)) - 1]
        tol = 0.001 * n[m]
        for route, c in routes:
            if c > kth + tol:
                assert route in top[m]
        for route, e in top[m].items():
            assert abs(e - dict(routes)[route]) <= tol and dict(routes)[route] >= kth - tol
    distinct = {r.month: r for r in P.approx_distinct_routes(spark, sf_small).collect()}
    for m, routes in by_month.items():
        assert abs(distinct[m].est_routes - len(routes)) <= 0.05 * len(routes)
        zones = {pu for (pu, _), _ in routes}
        assert abs(distinct[m].est_pickup_zones - len(zones)) <= 0.05 * len(zones)
    dest = defaultdict(set)
    for (m, pu, do) in exact:
        dest[(m, pu)].add(do)
    for r in P.approx_destinations_per_zone(spark, sf_small).collect():
        true = len(dest[(r.month, r.pick_up)])
        assert abs(r.est_destinations - true) <= max(0.05 * true, 0.5)


def test_distance_quantiles_are_observed_and_close(spark, sf_small):
    st = P.trip_staging(spark, sf_small)
    dist = defaultdict(list)
    for r in st.rows("trip_distance").collect():
        if r.trip_distance is not None:
            dist[(r.month, r.pick_up, r.drop_off)].append(r.trip_distance)
    for r in P.approx_trip_distance_quantiles(spark, sf_small).collect():
        values = sorted(dist[(r.month, r.pick_up, r.drop_off)])
        n = len(values)
        assert r.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r.median_miles), (0.9, r.p90_miles)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "estimate must be an observed value"
            assert min(abs(p - q * n) for p in positions) <= tol + 1


def power_iteration(edges, d=0.85, iters=500):
    zones = sorted({u for u, _ in edges} | {v for _, v in edges})
    out = defaultdict(float)
    for (u, _), w in edges.items():
        out[u] += w
    n = len(zones)
    s = {z: 1.0 / n for z in zones}
    for _ in range(iters):
        dangling = sum(s[z] for z in zones if out[z] == 0)
        nxt = {z: (1 - d) / n + d * dangling / n for z in zones}
        for (u, v), w in edges.items():
            nxt[v] += d * s[u] * w / out[u]
        s = nxt
    return s


def test_zone_flow_rank_matches_power_iteration(spark):
    rows = [
        ("2020-01", "a", "b", 3), ("2020-01", "b", "a", 1), ("2020-01", "b", "c", 2),
        ("2020-01", "c", "c", 1), ("2020-01", "a", "d", 1),  # d has no outgoing trips
        ("2020-02", "x", "y", 5),
    ]
    df = spark.createDataFrame(rows, "month STRING, pick_up STRING, drop_off STRING, trips BIGINT")
    got = {(r.month, r.zone): r.score for r in zone_flow_rank(df).collect()}
    for month in ("2020-01", "2020-02"):
        edges = {(u, v): float(w) for m, u, v, w in rows if m == month}
        expect = power_iteration(edges)
        assert math.isclose(sum(v for (m, _), v in got.items() if m == month), 1.0, rel_tol=1e-9)
        for z, v in expect.items():
            assert math.isclose(got[(month, z)], v, rel_tol=1e-9, abs_tol=1e-12)
