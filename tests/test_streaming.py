"""Streaming jobs end equal to the batch jobs, across many micro-batches and a restart."""

import os
import re
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cropspark.operators import zonal
from cropspark.plans import daily
from cropspark.streaming import jobs
from cropspark.streaming.store import KeyedTable, PixelArchive

from .compare import frames_equal
from .test_plans import plan_text

STATIC = ("field_sites", "county_shapes", "scene_catalog", "yield_rows", "feature_exports")


def _split(src_root, dst, table, parts, with_repeats):
    t = pq.read_table(f"{src_root}/{table}.parquet")
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        chunk = t.slice(bounds[i], bounds[i + 1] - bounds[i])
        if with_repeats and i == parts - 1:
            # re-deliver the first rows of the table again, long after the originals
            import pyarrow as pa
            chunk = pa.concat_tables([chunk, t.slice(0, min(200, n))])
        path = os.path.join(dst, f"{table}_{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


@pytest.fixture(scope="module")
def split_root(small_root):
    staging = tempfile.mkdtemp(prefix="cropspark-split-")
    for name in STATIC:
        shutil.copy(f"{small_root}/{name}.parquet", staging)
    files = {}
    for table in ("optical_pixels", "radar_pixels", "weather_pixels", "yield_replies"):
        files[table] = _split(small_root, staging, table, 3, with_repeats=table != "yield_replies")
    return staging, files


def _write(files, upto):
    for parts in files.values():
        for path, chunk in parts[:upto]:
            if not os.path.exists(path):
                pq.write_table(chunk, path)


def test_stream_daily_series_matches_batch_after_restart(spark, small_root, split_root):
    folder, files = split_root
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    _write(files, 2)
    jobs.stream_daily_series(spark, folder, store=store, max_files_per_trigger=1).count()
    _write(files, 3)
    got = jobs.stream_daily_series(spark, folder, store=store, max_files_per_trigger=1)
    frames_equal(got, daily.daily_series(spark, small_root).toPandas(), ["site_id", "date"])


def test_stream_scene_means_and_yields_match_batch(spark, small_root, split_root):
    folder, files = split_root
    _write(files, 3)
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    got = jobs.stream_zonal_scene_means(spark, folder, store=store, max_files_per_trigger=1)
    frames_equal(got, daily.zonal_scene_means(spark, small_root).toPandas(),
                 ["site_id", "scene_id", "date", "band"])
    ys = jobs.stream_yield_replies(spark, folder, store=store, max_files_per_trigger=1)
    frames_equal(ys, _batch_yields(spark, small_root), ["state", "county", "year"])


def _batch_yields(spark, root):
    from cropspark.sources.tables import read_table
    from cropspark.sources.yields import parse_yield_replies
    return parse_yield_replies(read_table(spark, root, "yield_replies")).toPandas()


def test_upsert_annual_summary_matches_batch(spark, small_root, split_root):
    from cropspark.plans.annual import annual_summary
    folder, files = split_root
    _write(files, 3)
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    got = jobs.upsert_annual_summary(spark, folder, store=store, max_files_per_trigger=1)
    frames_equal(got, annual_summary(spark, small_root).toPandas(), ["site_id", "Year"])


def test_streams_read_tables_stored_as_folders(spark, small_root):
    folder = tempfile.mkdtemp(prefix="cropspark-parts-")
    table = pq.read_table(f"{small_root}/yield_replies.parquet")
    os.mkdir(f"{folder}/yield_replies.parquet")
    for part in range(3):
        rows = table.slice(part * table.num_rows // 3, (part + 1) * table.num_rows // 3 - part * table.num_rows // 3)
        pq.write_table(rows, f"{folder}/yield_replies.parquet/part-{part}.parquet")
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    got = jobs.stream_yield_replies(spark, folder, store=store)
    frames_equal(got, _batch_yields(spark, small_root), ["state", "county", "year"])


def test_stopped_update_changes_nothing_and_keys_can_leave(spark, monkeypatch):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="cropspark-keyed-") + "/table", ["site"])

    def rows(*values):
        return spark.createDataFrame(values, "site int, value int")

    def current():
        return sorted(tuple(r) for r in table.current().select("site", "value").collect())

    table.replace(rows((1, 10), (1, 11), (2, 20)))
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(table, "_settle", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        table.replace(rows((1, 12)))
    assert current() == [(1, 10), (1, 11), (2, 20)]
    table.replace(rows((1, 12)))
    assert current() == [(1, 12), (2, 20)]
    table.replace(rows((3, 30)), affected=rows((2, 0), (3, 0)))
    assert current() == [(1, 12), (3, 30)]


def test_updated_tables_read_one_copy_and_the_updates_since(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="cropspark-keyed-") + "/table"
    table = KeyedTable(spark, path, ["site"], fewest_updates=1)

    def rows(*values):
        return spark.createDataFrame(values, "site int, value int")

    def current():
        return sorted(tuple(r) for r in table.current().select("site", "value").collect())

    table.replace(rows((1, 10), (2, 20)))
    table.replace(rows((1, 11), (3, 30), (4, 40)))
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(table, "_list", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        table.replace(rows((2, 21)))
    assert current() == [(1, 11), (2, 20), (3, 30), (4, 40)]
    table.replace(rows((2, 0)).where("false"), affected=rows((2, 0)))
    assert current() == [(1, 11), (3, 30), (4, 40)]
    read = {f.split("/rows/")[0] for f in table.current().inputFiles() if "/rows/" in f}
    assert len(read) == 1 and "/table/copies/" in read.pop()
    table.replace(rows((3, 31)))  # too little for another copy
    assert current() == [(1, 11), (3, 31), (4, 40)] and len(os.listdir(f"{path}/copies")) == 3


def test_pixel_streams_keep_no_state(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    jobs.stream_zonal_scene_means(spark, small_root, store=store)
    offsets = f"{store}/stream_zonal_scene_means/offsets/pixels"
    assert os.path.isdir(offsets) and not os.path.exists(f"{offsets}/state")


def test_archived_scenes_are_shuffled_once(spark, small_root):
    pixels = zonal.pixel_observations(spark, small_root)
    archive = PixelArchive(spark, tempfile.mkdtemp(prefix="cropspark-archive-") + "/pixels")
    rows = archive.scenes_of(archive.add(pixels), pixels.schema)
    assert rows.count() == pixels.distinct().count()
    scenes = rows.groupBy("sensor", "scene_id", "date").count()
    assert len(re.findall(r"^\(\d+\) Exchange$", plan_text(scenes), re.M)) == 1


def test_streamed_scene_means_are_settled_by_scene(spark, small_root):
    store = tempfile.mkdtemp(prefix="cropspark-stream-store-")
    jobs.stream_zonal_scene_means(spark, small_root, store=store)
    tables = jobs.StreamingTables(spark, f"{store}/stream_zonal_scene_means")
    means, settled = tables.scenes.current(), spark.read.parquet(f"{tables.scenes.path}/settled/*")
    scenes = means.select("sensor", "scene_id", "date").distinct().count()
    assert settled.count() == scenes < means.count()
    site = means.select("site_id").limit(1).toPandas()["site_id"][0]
    wanted = spark.createDataFrame([(int(site),)], "site_id long")
    assert tables.scenes.current(wanted).count() == means.where(means["site_id"] == int(site)).count()
