"""Overlap test of even-odd regions on shapes built for the test."""

from cropspark.functions.geometry import regions_overlap


def sq(x0, y0, x1, y1):
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1}, {"x": x0, "y": y0}]


def test_overlap_cases():
    a = [sq(0, 0, 2, 2)]
    assert regions_overlap(a, [sq(1, 1, 3, 3)])
    assert not regions_overlap(a, [sq(2, 0, 4, 2)])          # shared edge only
    assert not regions_overlap(a, [sq(2, 2, 3, 3)])          # shared corner only
    holed = [sq(0, 0, 4, 4), sq(1, 1, 3, 3)]
    assert not regions_overlap(holed, [sq(1, 1, 3, 3)])      # fills the hole exactly
    assert regions_overlap(holed, [sq(0.5, 0.5, 1.5, 1.5)])  # straddles the hole's edge
    assert not regions_overlap(holed, [sq(1.5, 1.5, 2.5, 2.5)])  # inside the hole
    tri = [[{"x": 0, "y": 0}, {"x": 4, "y": 0}, {"x": 0, "y": 4}, {"x": 0, "y": 0}]]
    assert regions_overlap(tri, [sq(1, 1, 1.5, 1.5)])
    assert not regions_overlap(tri, [sq(2.5, 2.5, 3, 3)])
    # crossing diagonals: overlap only between the slab ends
    x1 = [[{"x": 0, "y": 0}, {"x": 1, "y": 0}, {"x": 3, "y": 2}, {"x": 2, "y": 2}, {"x": 0, "y": 0}]]
    x2 = [[{"x": 2, "y": 0}, {"x": 3, "y": 0}, {"x": 1, "y": 2}, {"x": 0, "y": 2}, {"x": 2, "y": 0}]]
    assert regions_overlap(x1, x2)


def test_overlapping_counties_job(spark, small_root):
    from cropspark.plans.inputs import overlapping_counties
    rows = overlapping_counties(spark, small_root).collect()
    assert all(r["county_id_a"] < r["county_id_b"] for r in rows)
    assert len({(r["county_id_a"], r["county_id_b"]) for r in rows}) == len(rows)


def test_thin_overlaps_count_and_split_borders_do_not():
    assert regions_overlap([sq(100, 40, 102, 42)], [sq(102 - 1e-10, 40, 104, 42)])
    # a nearly level border that one side splits at a rounded point
    left, right, between = (100.0, 40.0), (101.3, 40.0007), (100.7, 40.0 + 0.0007 * 0.7 / 1.3)

    def region(*points):
        return [[{"x": x, "y": y} for x, y in (*points, points[0])]]

    assert not regions_overlap(region(left, right, (101.3, 41.0), (100.0, 41.0)), region(left, between, right, (101.3, 39.0), (100.0, 39.0)))
