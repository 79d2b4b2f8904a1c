"""Exact positive-area overlap test for two even-odd polygon regions.

Used on candidate pairs only (pairs whose bounding boxes overlap), inside
pandas tasks.  The plane is cut into horizontal slabs at every vertex
y-value of either shape.  Within a slab no vertex occurs, so each shape's
inside is a set of trapezoids between consecutive crossing edges (even-odd
rule).  Two trapezoids share area exactly when the concave function
min(right edges) - max(left edges) is positive at a slab end or where two
left or two right edges cross; checking those points is exact.
"""

import numpy as np

#: Rounding error of a computed crossing, as a share of the largest coordinate: 64 units in the last place.
ROUNDING = 64 * np.finfo("float64").eps


def ring_edges(rings):
    """Non-horizontal edges (x0, y0, x1, y1) of all rings of one shape."""
    out = []
    for ring in rings or []:
        pts = [(float(p["x"]), float(p["y"])) for p in ring]
        for (x0, y0), (x1, y1) in zip(pts[:-1], pts[1:]):
            if y0 != y1:
                out.append((x0, y0, x1, y1))
    return np.array(out, dtype="float64").reshape(-1, 4)


def _trapezoids(edges, ya, yb):
    lo = np.minimum(edges[:, 1], edges[:, 3])
    hi = np.maximum(edges[:, 1], edges[:, 3])
    e = edges[(lo <= ya) & (hi >= yb)]
    if len(e) < 2:
        return None
    slope = (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1])
    xa = e[:, 0] + slope * (ya - e[:, 1])
    xb = e[:, 0] + slope * (yb - e[:, 1])
    order = np.argsort(xa + xb, kind="stable")
    xa, xb = xa[order], xb[order]
    k = len(xa) // 2 * 2
    return xa[0:k:2], xb[0:k:2], xa[1:k:2], xb[1:k:2]


def _positive(la0, la1, ra0, ra1, lb0, lb1, rb0, rb1, error):
    def f(t):
        left = np.maximum(la0 + (la1 - la0) * t, lb0 + (lb1 - lb0) * t)
        right = np.minimum(ra0 + (ra1 - ra0) * t, rb0 + (rb1 - rb0) * t)
        return right - left

    best = np.maximum(f(0.0), f(1.0))
    for p0, p1, q0, q1 in ((ra0, ra1, rb0, rb1), (la0, la1, lb0, lb1)):
        den = (p1 - p0) - (q1 - q0)
        with np.errstate(divide="ignore", invalid="ignore"):
            t = np.where(den != 0, (q0 - p0) / den, 0.0)
        t = np.clip(np.nan_to_num(t), 0.0, 1.0)
        best = np.maximum(best, f(t))
    return bool(np.any(best > error))


def regions_overlap(rings_a, rings_b):
    """True when the even-odd regions of the two shapes share positive area."""
    ea, eb = ring_edges(rings_a), ring_edges(rings_b)
    if len(ea) < 2 or len(eb) < 2:
        return False
    y_lo = max(min(ea[:, 1].min(), ea[:, 3].min()), min(eb[:, 1].min(), eb[:, 3].min()))
    y_hi = min(max(ea[:, 1].max(), ea[:, 3].max()), max(eb[:, 1].max(), eb[:, 3].max()))
    if not y_lo < y_hi:
        return False
    ys = np.unique(np.concatenate([ea[:, 1], ea[:, 3], eb[:, 1], eb[:, 3]]))
    ys = ys[(ys >= y_lo) & (ys <= y_hi)]
    scale = max(np.abs(ea).max(), np.abs(eb).max())
    for ya, yb in zip(ys[:-1], ys[1:]):
        ta, tb = _trapezoids(ea, ya, yb), _trapezoids(eb, ya, yb)
        if ta is None or tb is None or len(ta[0]) == 0 or len(tb[0]) == 0:
            continue
        la0, la1, ra0, ra1 = (v[:, None] for v in ta)
        lb0, lb1, rb0, rb1 = (v[None, :] for v in tb)
        # An error in y moves a crossing by as much times the edge's slope.
        slope = max(np.abs(t[1] - t[0]).max() for t in (ta[:2], ta[2:], tb[:2], tb[2:])) / (yb - ya)
        if _positive(la0, la1, ra0, ra1, lb0, lb1, rb0, rb1, ROUNDING * scale * (1 + slope)):
            return True
    return False
