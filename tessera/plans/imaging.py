"""Jobs over image collections (``images`` headers and decoded ``image_slices``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import volumes
from tessera.operators import voxels as vx
from tessera.session import work_path, write_table
from tessera.sources.tables import read_table


def images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    good, _bad = vx.valid_slices(read_table(spark, data_dir, "image_slices"), images(spark, data_dir))
    return good


def voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    return vx.to_voxels(valid(spark, data_dir))


def slices_to_voxels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate slices (invalid ones to a quarantine table) and write the voxel table."""
    good, bad = vx.valid_slices(read_table(spark, data_dir, "image_slices"), images(spark, data_dir))
    base = work_path(spark, "voxels")
    write_table(bad, base + "/quarantine")
    return write_table(vx.to_voxels(good), base + "/voxels")


def image_profile(spark, data_dir):
    return vx.image_profile(voxels(spark, data_dir), images(spark, data_dir))


def slice_volume(spark, data_dir):
    return vx.slice_volume(valid(spark, data_dir))


def intensity_histogram(spark, data_dir):
    return vx.intensity_histogram(voxels(spark, data_dir))


def threshold_mask(spark, data_dir):
    return vx.threshold_mask(voxels(spark, data_dir))


def mask_morphology(spark, data_dir):
    return volumes.mask_morphology(valid(spark, data_dir))


def convolve(spark, data_dir):
    return vx.convolve(valid(spark, data_dir))


def median_filter(spark, data_dir):
    return vx.median_filter(valid(spark, data_dir))


def percentile_filter(spark, data_dir, size: int = 3, p: float = 60.0):
    """Every voxel as a percentile of the square around it, in its slice."""
    return vx.percentile_filter(valid(spark, data_dir), size, p)


def gaussian_filter(spark, data_dir):
    return vx.gaussian_filter(valid(spark, data_dir))


def sobel_magnitude(spark, data_dir):
    return vx.sobel_magnitude(valid(spark, data_dir))


def label_components(spark, data_dir):
    """Labelled voxels, plus the number of components per image and time point
    written beside them."""
    labels = write_table(volumes.label_components(valid(spark, data_dir)), work_path(spark, "labels"))
    counts = labels.groupBy("image_id", "t").agg(F.max("label").alias("components"))
    write_table(counts, work_path(spark, "label_counts"))
    return labels


def _labels(spark, data_dir):
    return write_table(volumes.label_components(valid(spark, data_dir)), work_path(spark, "labels"))


def select_object(spark, data_dir):
    return vx.central_object(_labels(spark, data_dir), images(spark, data_dir))


def object_bounding_boxes(spark, data_dir):
    """Boxes of every object; the cropped voxels of each box are written."""
    boxes = vx.bounding_boxes(_labels(spark, data_dir))
    boxes = write_table(boxes, work_path(spark, "boxes"))
    write_table(vx.crop(voxels(spark, data_dir), boxes), work_path(spark, "cropped"))
    return boxes


def object_measurements(spark, data_dir):
    """Size, volume, centroid and intensity histogram of every object and of all objects of a volume together."""
    return vx.measure_objects(voxels(spark, data_dir), _labels(spark, data_dir), images(spark, data_dir))


def region_variance(spark, data_dir):
    return vx.region_variance(voxels(spark, data_dir), _labels(spark, data_dir))


def center_of_mass(spark, data_dir):
    return vx.center_of_mass(voxels(spark, data_dir))


def distance_transform(spark, data_dir):
    return volumes.distance_transform(valid(spark, data_dir))


def _frames(spark, data_dir):
    return valid(spark, data_dir).select("image_id", "t").distinct()


def region_volume(spark, data_dir):
    return vx.region_volume(_labels(spark, data_dir), images(spark, data_dir), _frames(spark, data_dir))


def ejection_fraction(spark, data_dir):
    """Ejection figures of cardiac series; the volume series is written."""
    imgs = images(spark, data_dir).where(F.col("modality") == "cardiac_mr")
    good = valid(spark, data_dir).where(F.col("modality") == "cardiac_mr")
    labels = write_table(volumes.label_components(good), work_path(spark, "labels"))
    vols = write_table(vx.region_volume(labels, imgs, good.select("image_id", "t").distinct()),
                       work_path(spark, "volume_series"))
    return vx.ejection_fraction(vols)


def recenter(spark, data_dir):
    return vx.recenter(voxels(spark, data_dir), images(spark, data_dir))


def rotate(spark, data_dir, angle: float = 25.0):
    return vx.rotate(valid(spark, data_dir), angle)


def affine_resample(spark, data_dir, A=((0.9, 0.2), (-0.2, 0.9)), b=(4.0, -3.0)):
    return vx.affine_resample(valid(spark, data_dir), A, b)


def zoom(spark, data_dir, fy: float = 0.5, fx: float = 0.5):
    return vx.zoom(valid(spark, data_dir), fy, fx)


def image_error(spark, data_dir):
    return vx.image_error(valid(spark, data_dir))


def mask_iou(spark, data_dir):
    return vx.mask_iou(valid(spark, data_dir))


def best_registration(spark, data_dir):
    return vx.best_registration(valid(spark, data_dir).where(F.col("modality") == "cardiac_mr"))


def align_series(spark, data_dir):
    """Align the frames of each heart series with its first frame, over all shifts.

    Shows the mean absolute difference before and after; the voxels of the
    aligned series are written."""
    series = valid(spark, data_dir).where(F.col("modality") == "cardiac_mr").select(
        "image_id", "t", "z", "ny", "nx", "pixels")
    moves = write_table(volumes.best_moves(series), work_path(spark, "moves"))
    aligned = write_table(volumes.moved(series, moves), work_path(spark, "aligned_slices"))
    write_table(vx.to_voxels(aligned), work_path(spark, "aligned_voxels"))

    def errors(slices: DataFrame, name: str) -> DataFrame:
        return vx.image_error(slices).select("image_id", "t", F.col("mae").alias(name))

    return (moves.join(errors(series, "mae_before"), ["image_id", "t"], "left")
            .join(errors(aligned, "mae_after"), ["image_id", "t"], "left")
            .select("image_id", "t", "angle", "dy", "dx", "iou", "mae_before", "mae_after"))


# ---------------------------------------------------------------- SQL
# DuckDB statements over ``images`` and ``image_slices`` stating what the jobs return.

VOXELS_SQL = """
WITH s AS (SELECT DISTINCT image_id, t, z, pixels FROM image_slices),
p AS (SELECT s.image_id, s.t, s.z, i.nx, unnest(s.pixels) AS px, generate_subscripts(s.pixels, 1) - 1 AS idx
      FROM s JOIN images i USING (image_id)
      WHERE s.t >= 0 AND s.t < i.nt AND s.z >= 0 AND s.z < i.nz AND len(s.pixels) = i.ny * i.nx)
SELECT image_id, t, z, CAST(idx // nx AS INTEGER) AS y, CAST(idx % nx AS INTEGER) AS x, CAST(px AS DOUBLE) AS v FROM p
"""

SLICES_TO_VOXELS_SQL = VOXELS_SQL

CENTER_OF_MASS_SQL = f"""
WITH v AS ({VOXELS_SQL})
SELECT image_id, t, CASE WHEN sum(v) <> 0 THEN sum(v * z) / sum(v) END AS cz,
       CASE WHEN sum(v) <> 0 THEN sum(v * y) / sum(v) END AS cy, CASE WHEN sum(v) <> 0 THEN sum(v * x) / sum(v) END AS cx
FROM v GROUP BY image_id, t
"""

THRESHOLD_MASK_SQL = f"""
WITH v AS ({VOXELS_SQL})
SELECT image_id, t, z, y, x, v >= 145 AS bone, v >= 45 AND v < 145 AS tissue,
       CASE WHEN v >= 145 THEN v ELSE 0.0 END AS masked_v FROM v
"""

IMAGE_PROFILE_SQL = f"""
WITH v AS ({VOXELS_SQL}),
g AS (SELECT image_id, count(*) AS voxels, min(v) AS v_min, max(v) AS v_max, avg(v) AS v_mean FROM v GROUP BY image_id)
SELECT image_id, modality, nt, nz, ny, nx, tags['Manufacturer'] AS manufacturer, coalesce(voxels, 0) AS voxels,
       v_min, v_max, v_mean, nz * dz AS fov_z, ny * dy AS fov_y, nx * dx AS fov_x, dz / dy AS aspect_zy,
       dy / dx AS aspect_yx
FROM images LEFT JOIN g USING (image_id)
"""

SLICE_VOLUME_SQL = f"""
WITH v AS ({VOXELS_SQL})
SELECT v.* FROM v JOIN images i USING (image_id) WHERE v.z = i.nz // 2
"""

INTENSITY_HISTOGRAM_SQL = f"""
WITH v AS ({VOXELS_SQL}),
f AS (SELECT image_id, t, count(*) AS total FROM v GROUP BY image_id, t),
grid AS (SELECT image_id, t, total, unnest(range(256)) AS level FROM f),
c AS (SELECT image_id, t, CAST(floor(v * 256 / 256) AS INTEGER) AS level, count(*) AS n FROM v
      WHERE v >= 0 AND v <= 255 GROUP BY ALL)
SELECT g.image_id, g.t, CAST(g.level AS INTEGER) AS level, coalesce(n, 0) AS count, coalesce(n, 0) / total AS density,
       sum(coalesce(n, 0) / total) OVER (PARTITION BY g.image_id, g.t ORDER BY g.level) AS cdf
FROM grid g LEFT JOIN c ON g.image_id = c.image_id AND g.t = c.t AND g.level = c.level
"""

IMAGE_ERROR_SQL = f"""
WITH v AS ({VOXELS_SQL})
SELECT a.image_id, a.t, count(*) AS voxels, avg(a.v - b.v) AS mean_diff, avg(abs(a.v - b.v)) AS mae
FROM v a JOIN v b ON a.image_id = b.image_id AND b.t = 0 AND a.z = b.z AND a.y = b.y AND a.x = b.x
WHERE a.t >= 1 GROUP BY a.image_id, a.t
"""

MASK_IOU_SQL = f"""
WITH v AS ({VOXELS_SQL}),
p AS (SELECT a.image_id, a.t, a.v >= 150 AS m, b.v >= 150 AS m0
      FROM v a JOIN v b ON a.image_id = b.image_id AND b.t = 0 AND a.z = b.z AND a.y = b.y AND a.x = b.x
      WHERE a.t >= 1)
SELECT image_id, t, count(*) FILTER (WHERE m AND m0) AS intersection, count(*) FILTER (WHERE m OR m0) AS union_count,
       CASE WHEN count(*) FILTER (WHERE m OR m0) > 0
            THEN count(*) FILTER (WHERE m AND m0) / count(*) FILTER (WHERE m OR m0) END AS iou
FROM p GROUP BY image_id, t
"""
