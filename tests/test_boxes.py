"""Pairs of boxes of very different sizes against a comparison of all of them."""

import random

from pyspark.sql import functions as F

from cropspark.operators.spatial import boxes_overlapping, level_cells


def boxes(seed, sizes):
    draw = random.Random(seed)
    rows = []
    for i, size in enumerate(sizes):
        x, y = round(draw.uniform(-180, 170), 1), round(draw.uniform(-90, 80), 1)
        rows.append((i, x, y, x + size, y + size * draw.choice([0.1, 1.0])))
    return rows


def test_boxes_of_all_sizes_pair_once_and_take_few_cells(spark):
    left = boxes(1, [0.0, 0.02, 0.5, 1.0, 4.0, 16.0, 90.0, 360.0] * 15)
    right = boxes(2, [0.0, 0.3, 1.0, 7.0, 64.0, 400.0] * 20)
    right += [(500, *left[3][3:], *left[3][3:]), (501, *left[5][1:])]  # one touches a corner, one is equal
    names = ["xmin", "ymin", "xmax", "ymax"]
    a = spark.createDataFrame([*left, (900, None, 0.0, 1.0, 1.0)], ["a", *names])
    b = spark.createDataFrame([*right, (901, 0.0, 0.0, None, 1.0)], ["b", *[f"r_{c}" for c in names]])
    want = sorted((i, j) for i, x0, y0, x1, y1 in left for j, u0, v0, u1, v1 in right
                  if x0 <= u1 and u0 <= x1 and y0 <= v1 and v0 <= y1)
    pairs = boxes_overlapping(a, b)
    assert sorted(tuple(r) for r in pairs.select("a", "b").collect()) == want
    assert set(pairs.columns) == {*a.columns, *b.columns}
    cells = level_cells(a.where("xmax - xmin <= 360"), 1.0)
    assert cells.where(F.col("meets_larger") == F.lit(False)).groupBy("a").count().agg(F.max("count")).first()[0] <= 4
    assert cells.groupBy("a").count().agg(F.max("count")).first()[0] <= 24
