"""Image kernels against direct loops, and the slice and volume jobs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tessera.operators import voxel_kernels as K
from tessera.operators import voxels as vx


def _reflect(i, n):
    while i < 0 or i >= n:
        i = -i - 1 if i < 0 else 2 * n - i - 1
    return i


def test_median_golden():
    img = np.array([[93, 36, 87], [18, 49, 51], [45, 32, 63]], float)
    assert K.median_max_mean(img)[0][1, 1] == 49


def test_convolution_matches_loops():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 255, (6, 7)).astype(float)
    got = K.convolve3(img, K.EDGE)
    for y in range(6):
        for x in range(7):
            want = sum(K.EDGE[dy + 1, dx + 1] * img[_reflect(y - dy, 6), _reflect(x - dx, 7)]
                       for dy in (-1, 0, 1) for dx in (-1, 0, 1))
            assert abs(got[y, x] - want) < 1e-9


def test_gaussian_keeps_constant_and_sobel_zero():
    img = np.full((5, 5), 9.0)
    assert np.allclose(K.gaussian(img, 3), 9.0)
    assert np.allclose(K.sobel(img)[2], 0.0)


@pytest.mark.parametrize("size, p", [(1, 50), (3, 0), (3, 60), (3, 100), (5, 37.5), (9, 50), (15, 90)])
def test_percentiles_match_sorting(size, p):
    img = np.random.default_rng(size).integers(0, 40, (6, 11)).astype(float)
    padded = np.pad(img, size // 2, mode="symmetric")
    windows = np.lib.stride_tricks.sliding_window_view(padded, (size, size)).reshape(6, 11, -1)
    want = np.sort(windows, axis=-1)[..., min(int(size * size * p // 100), size * size - 1)]
    assert (K.percentile(img, size, p) == want).all()
    assert (K.percentile(img, size, p, cells=200) == want).all()


def test_percentile_golden():
    img = np.array([[93, 36, 87], [18, 49, 51], [45, 32, 63]], float)
    assert K.percentile(img, 3, 60)[1, 1] == 51


def test_rotation_by_zero_is_identity_and_quarter_turn():
    img = np.arange(9, dtype=float).reshape(3, 3)
    assert (K.rotate_nearest(img, 0) == img).all()
    turned = K.rotate_nearest(img, 90)
    # counter-clockwise on screen: the right column moves to the top row
    assert list(turned[0]) == [2.0, 5.0, 8.0]


def test_slice_jobs_on_tables(spark, small_dir):
    from tessera.plans import imaging
    vox = imaging.voxels(spark, small_dir)
    n = vox.count()
    assert imaging.convolve(spark, small_dir).count() == n
    com = imaging.center_of_mass(spark, small_dir).collect()
    assert all(r.cz is None or r.cz >= 0 for r in com)
    good, bad = vx.valid_slices(spark.read.parquet(f"{small_dir}/image_slices.parquet"),
                                spark.read.parquet(f"{small_dir}/images.parquet"))
    assert good.count() + bad.count() > 0


def test_voxels_are_handed_over_before_all_slices_are_done():
    done = []

    def slices():
        for z in range(100):
            done.append(z)
            yield pd.DataFrame({"z": np.full(10_000, z)})

    pieces = vx._in_pieces(slices())
    sizes = [len(next(pieces))]
    assert len(done) * 10_000 == vx.PIECE == sizes[0]
    assert sum(sizes + [len(p) for p in pieces]) == 1_000_000 and done == list(range(100))


def test_objects_are_measured_alone_and_together(spark):
    rows = [(1, 0, 0, 0, 0, 2.0, 1), (1, 0, 0, 0, 1, 6.0, 1), (1, 0, 1, 3, 3, 2.0, 2), (1, 0, 1, 3, 4, 300.0, 2),
            (2, 0, 0, 0, 0, 0.0, 1), (1, 0, 2, 0, 0, 9.0, None)]
    table = spark.createDataFrame(rows, "image_id long, t int, z int, y int, x int, v double, label int")
    images = spark.createDataFrame([(1, 2.0, 1.0, 0.5), (2, 1.0, 1.0, 1.0)],
                                   "image_id long, dz double, dy double, dx double")
    got = {(r.image_id, r.label): r for r in
           vx.measure_objects(table.drop("label"), table.where("label IS NOT NULL"), images).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, None), (2, 1), (2, None)}
    one, both = got[1, 1], got[1, None]
    assert (one.voxels, one.volume, one.cz, one.cy, one.cx) == (2, 2.0, 0.0, 0.0, 0.75)
    assert (both.voxels, both.volume) == (4, 4.0) and math.isclose(both.cz, 302 / 310)
    assert len(both.histogram) == 256 and sum(both.histogram) == 3 and both.histogram[2] == 2
    assert got[2, 1].cz is None and got[2, 1].histogram[0] == 1


def _written_voxels(spark, path):
    """Two frames of 4 x 4 x 4 voxels with one object each, read from a file that is small enough to broadcast."""
    (spark.range(128).selectExpr("1L AS image_id", "int(id div 64) AS t", "int(id div 16 % 4) AS z", "int(id div 4 % 4) AS y",
                                 "int(id % 4) AS x", "double(id % 7) AS v", "1 AS label").write.parquet(str(path / "voxels")))
    images = spark.createDataFrame([(1, 4, 4, 4, 1.0, 1.0, 1.0)],
                                   "image_id long, nz int, ny int, nx int, dz double, dy double, dx double")
    return spark.read.parquet(str(path / "voxels")), images


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_variance_broadcasts_no_voxels(spark, tmp_path):
    table, _ = _written_voxels(spark, tmp_path)
    got = vx.region_variance(table.drop("label"), table.drop("v"))
    assert "BroadcastHashJoin" not in _plan(got)
    assert sorted((r.t, r.scope, r.voxels) for r in got.collect()) == [
        (t, scope, 64) for t in (0, 1) for scope in ("all", "label", "labelled")]


def test_central_object_broadcasts_no_voxels(spark, tmp_path):
    table, images = _written_voxels(spark, tmp_path)
    got = vx.central_object(table.drop("v"), images)
    assert "BroadcastHashJoin" not in _plan(got) and got.count() == 128


def test_volume_of_central_object_broadcasts_no_voxels(spark, tmp_path):
    table, images = _written_voxels(spark, tmp_path)
    got = vx.region_volume(table.drop("v"), images, table.select("image_id", "t").distinct())
    assert _plan(got).count("ShuffledHashJoin") >= 2
    assert sorted((r.t, r.voxels, r.volume) for r in got.collect()) == [(0, 64, 64.0), (1, 64, 64.0)]


def test_measuring_broadcasts_no_voxels(spark, tmp_path):
    table, images = _written_voxels(spark, tmp_path)
    got = vx.measure_objects(table.drop("label"), table.drop("v"), images)
    assert "BroadcastHashJoin" not in _plan(got) and {r.voxels for r in got.collect()} == {64}
