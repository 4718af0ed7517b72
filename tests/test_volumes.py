"""Closing, objects and distances across slabs, absent planes and flat images, against direct loops."""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pytest
from tessera.operators import voxel_kernels as K
from tessera.plans import imaging

SLICES = ("image_id long, t int, z int, nt int, nz int, ny int, nx int, dz double, dy double, dx double, "
          "modality string, pixels array<smallint>")
SPACING = (2.0, 1.0, 0.5)


def _random(shape, absent=(), density=0.1, seed=0):
    """Intensities of 0 and 200, and which planes there are."""
    present = ~np.isin(np.arange(shape[0]), absent)
    planes = np.where(np.random.default_rng(seed).random(shape) < density, 200, 0)
    return planes * present[:, None, None], present


def _table(spark, cases):
    rows = [(i, 0, z, 1, *planes.shape, *SPACING, "brain_mr", planes[z].ravel().tolist())
            for i, (planes, present) in enumerate(cases) for z in np.flatnonzero(present).tolist()]
    return spark.createDataFrame(rows, SLICES)


def _neighbours(p, shape):
    for axis in range(3):
        if shape[axis] > 1:
            for step in (-1, 1):
                yield tuple(c + step * (a == axis) for a, c in enumerate(p))


def _closing(mask, present, steps):
    """Dilation and erosion one step at a time; positions without a voxel stay unset."""
    there = np.broadcast_to(present[:, None, None], mask.shape)

    def is_set(m, q):
        return all(0 <= c < n for c, n in zip(q, m.shape)) and m[q]

    now = mask
    for _ in range(steps):
        now = np.array([there[p] and (now[p] or any(is_set(now, q) for q in _neighbours(p, mask.shape)))
                        for p in np.ndindex(mask.shape)]).reshape(mask.shape)
    dilated = now
    for _ in range(steps):
        now = np.array([now[p] and all(is_set(now, q) for q in _neighbours(p, mask.shape))
                        for p in np.ndindex(mask.shape)]).reshape(mask.shape)
    return dilated, now


def _flood(mask):
    labels, count = np.zeros(mask.shape, int), 0
    for start in map(tuple, np.argwhere(mask)):
        if labels[start]:
            continue
        count += 1
        labels[start], queue = count, deque([start])
        while queue:
            p = queue.popleft()
            for q in _neighbours(p, mask.shape):
                if all(0 <= c < n for c, n in zip(q, mask.shape)) and mask[q] and not labels[q]:
                    labels[q] = count
                    queue.append(q)
    return labels


CASES = [_random((40, 6, 7), density=0.02), _random((36, 5, 5), absent=(3, 15, 16, 30), density=0.04, seed=1),
         _random((1, 12, 14), density=0.08, seed=2), _random((20, 1, 9), density=0.05, seed=3)]


def test_long_thin_object_has_one_label():
    mask = np.zeros((1, 60, 61), bool)
    mask[0, ::2] = True
    mask[0, 1::4, -1] = mask[0, 3::4, 0] = True
    assert set(K.first_voxels(mask)) == {0}


def test_envelope_equals_all_pairs():
    rng = np.random.default_rng(3)
    squared = np.where(rng.random((50, 30)) < 0.3, np.inf, rng.random((50, 30)) * 100)
    squared[7] = np.inf
    at = np.arange(30)
    want = (squared[:, None, :] + ((at[:, None] - at) * 1.5) ** 2).min(axis=2)
    assert np.allclose(K.nearest_on_lines(squared, 1.5), want)


def _iou_after(mask, fixed, dy, dx):
    moved = K.shift(mask, dy, dx)
    union = (moved | fixed).sum()
    return (moved & fixed).sum() / union if union else 0.0


def test_overlaps_of_all_shifts_equal_single_shifts():
    rng = np.random.default_rng(5)
    planes = [(rng.random((5, 7)) < 0.4, rng.random((5, 7)) < 0.4) for _ in range(3)]
    overlaps = K.ShiftOverlaps(5, 7)
    for moving, fixed in planes:
        overlaps.add(moving, fixed)
    got = overlaps.iou()
    for dy in range(-4, 5):
        for dx in range(-6, 7):
            moved = np.stack([K.shift(m, dy, dx) for m, _ in planes])
            fixed = np.stack([f for _, f in planes])
            assert math.isclose(got[dy + 4, dx + 6], (moved & fixed).sum() / (moved | fixed).sum())


def test_alignment_never_loses_overlap(spark, small_dir):
    from tessera.plans import imaging
    plain = {(r.image_id, r.t): r.iou or 0.0 for r in imaging.mask_iou(spark, small_dir).collect()}
    few = {(r.image_id, r.t): r.iou for r in imaging.best_registration(spark, small_dir).collect()}
    aligned = imaging.align_series(spark, small_dir).collect()
    assert aligned and all(r.iou >= max(plain[r.image_id, r.t], few[r.image_id, r.t]) - 1e-12 for r in aligned)


def test_flat_images_have_objects(spark, small_dir):
    """Every job on objects finds them in images of a single plane too."""
    from tessera.plans import imaging
    flat = {r.image_id for r in imaging.images(spark, small_dir).where("nz = 1").collect()}
    labels = imaging.label_components(spark, small_dir).where("label = 1")
    assert flat and flat <= {r.image_id for r in labels.select("image_id").distinct().collect()}
    sizes = {(r.image_id, r.t, r.label): r.voxels for r in imaging.object_measurements(spark, small_dir).collect()}
    boxes = {(r.image_id, r.t, r.label): r for r in imaging.object_bounding_boxes(spark, small_dir).collect()}
    assert boxes and all(sizes[k] == b.voxels <= (b.z1 - b.z0) * (b.y1 - b.y0) * (b.x1 - b.x0) for k, b in boxes.items())
    variance = {(r.image_id, r.t, r.label): r.voxels for r in imaging.region_variance(spark, small_dir).where("scope = 'label'").collect()}
    assert variance == {k: v for k, v in sizes.items() if k[2] is not None}
    chosen = imaging.select_object(spark, small_dir).groupBy("image_id", "t", "label").count().collect()
    assert chosen and all(sizes[r.image_id, r.t, r.label] == r["count"] for r in chosen)
    volume = {(r.image_id, r.t): r.voxels for r in imaging.region_volume(spark, small_dir).collect()}
    assert {k: v for k, v in volume.items() if v} == {(r.image_id, r.t): r["count"] for r in chosen}


@pytest.fixture
def small_broadcasts(spark):
    """Tables of more than 4 MB in memory can't be broadcast."""
    name = "spark.sql.maxBroadcastTableSize"
    before = spark.conf.get(name)
    spark.conf.set(name, "4m")
    yield
    spark.conf.set(name, before)


def _one_large_object(spark):
    """A bright volume on three slabs; closing takes one voxel off every side."""
    return _table(spark, [_random((48, 48, 48), density=1.0)])


def test_boxes_are_found_without_broadcasting_voxels(spark, small_broadcasts, tmp_path):
    valid = _one_large_object(spark)
    valid.select("image_id", "t", "z", "pixels").write.parquet(str(tmp_path / "image_slices.parquet"))
    valid.drop("t", "z", "pixels").distinct().write.parquet(str(tmp_path / "images.parquet"))
    boxes = imaging.object_bounding_boxes(spark, str(tmp_path)).collect()
    assert [tuple(b) for b in boxes] == [(0, 0, 1, 1, 47, 1, 47, 1, 47, 46 ** 3)]
