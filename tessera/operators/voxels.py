"""Image collections as tables.

``images``: one row per series (shape nt, nz, ny, nx; spacing dz, dy, dx;
header tags).  ``image_slices``: one decoded plane per (image_id, t, z) as a
row-major pixel array.  ``voxels``: the long table (image_id, t, z, y, x, v).

In-plane filters run on slice rows (a slice stays one row, so no shuffle is
needed); whole-collection measurements are ordinary aggregates and joins over the
voxel table.  ``volumes`` holds the operations that look across planes.

Files of voxel rows are tiny beside the same rows in memory, so Spark would take a
written voxel table for one that it can broadcast.  Joins of such tables are hinted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import voxel_kernels as K
from tessera.session import ship_package

SHAPE = ["nt", "nz", "ny", "nx"]
SPACING = ["dz", "dy", "dx"]
KEY = ["image_id", "t", "z", "y", "x"]
PIECE = 250_000  # voxels that a Python worker hands over at once


def valid_slices(slices: DataFrame, images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) slices with the image header attached.

    A slice is valid when its image exists, t and z are in range and the
    pixel array has ny * nx elements.  Repeated slices are copies and count
    once."""
    dedup = slices.dropDuplicates(["image_id", "t", "z"])
    head = images.select("image_id", *SHAPE, *SPACING, "modality")
    joined = dedup.join(head, "image_id", "left")
    ok = (F.col("nt").isNotNull() & (F.col("t") >= 0) & (F.col("t") < F.col("nt"))
          & (F.col("z") >= 0) & (F.col("z") < F.col("nz"))
          & (F.size("pixels") == F.col("ny") * F.col("nx")))
    reason = (F.when(F.col("nt").isNull(), "unknown image")
              .when((F.col("t") < 0) | (F.col("t") >= F.col("nt")), "t out of range")
              .when((F.col("z") < 0) | (F.col("z") >= F.col("nz")), "z out of range")
              .otherwise("wrong pixel count"))
    return joined.where(ok), joined.where(~ok).select("image_id", "t", "z", F.size("pixels").alias("pixels"),
                                                      reason.alias("reason"))


def to_voxels(valid: DataFrame, *keep: str) -> DataFrame:
    """One row per pixel: y = i div nx, x = i mod nx, v as double, and the columns to ``keep``."""
    return valid.select("image_id", "t", "z", "nx", *keep, F.posexplode("pixels").alias("i", "p")).select(
        "image_id", "t", "z", (F.col("i") / F.col("nx")).cast("int").alias("y"),
        (F.col("i") % F.col("nx")).cast("int").alias("x"), F.col("p").cast("double").alias("v"), *keep)


# ------------------------------------------------------------ slice maps


def _in_pieces(slices: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The voxels of the slices in tables of about ``PIECE`` rows, since a batch of slices has many times that."""
    held, size = [], 0
    for voxels in slices:
        held.append(voxels)
        size += len(voxels)
        if size >= PIECE:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def map_slices(valid: DataFrame, fn: Callable[[np.ndarray, pd.Series], dict[str, np.ndarray]],
               fields: Sequence[str]) -> DataFrame:
    """Apply ``fn(image, row)`` to every slice; it returns equally shaped 2-D
    arrays, emitted as voxel rows with one column per field."""
    ship_package(valid.sparkSession)
    cols = ["image_id", "t", "z", "ny", "nx", "pixels"]
    out_schema = ", ".join(["image_id long, t int, z int, y int, x int"] + [f"{f} double" for f in fields])
    names = list(fields)

    def mapped(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                img = np.asarray(row.pixels, dtype=float).reshape(row.ny, row.nx)
                res = fn(img, row)
                yy, xx = np.mgrid[0:row.ny, 0:row.nx]
                part = {"image_id": np.full(img.size, row.image_id, dtype=np.int64),
                        "t": np.full(img.size, row.t, dtype=np.int32),
                        "z": np.full(img.size, row.z, dtype=np.int32),
                        "y": yy.ravel().astype(np.int32), "x": xx.ravel().astype(np.int32)}
                for f in names:
                    part[f] = np.asarray(res[f], dtype=float).ravel()
                yield pd.DataFrame(part)

    return valid.select(*cols).mapInPandas(lambda batches: _in_pieces(mapped(batches)), out_schema)


def map_slices_resized(valid: DataFrame, fn: Callable[[np.ndarray, pd.Series], np.ndarray]) -> DataFrame:
    """Like ``map_slices`` for one output field ``v`` whose shape may differ."""
    ship_package(valid.sparkSession)

    def mapped(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                img = np.asarray(row.pixels, dtype=float).reshape(row.ny, row.nx)
                out = np.asarray(fn(img, row), dtype=float)
                yy, xx = np.mgrid[0:out.shape[0], 0:out.shape[1]]
                yield pd.DataFrame({
                    "image_id": np.full(out.size, row.image_id, dtype=np.int64),
                    "t": np.full(out.size, row.t, dtype=np.int32), "z": np.full(out.size, row.z, dtype=np.int32),
                    "y": yy.ravel().astype(np.int32), "x": xx.ravel().astype(np.int32), "v": out.ravel()})

    return valid.select("image_id", "t", "z", "ny", "nx", "pixels").mapInPandas(
        lambda batches: _in_pieces(mapped(batches)), "image_id long, t int, z int, y int, x int, v double")


def convolve(valid: DataFrame) -> DataFrame:
    return map_slices(valid, lambda img, _r: {"smooth": K.convolve3(img, K.SMOOTH), "edge": K.convolve3(img, K.EDGE)},
                      ["smooth", "edge"])


def median_filter(valid: DataFrame, size: int = 3) -> DataFrame:
    def fn(img, _r):
        med, mx, mean = K.median_max_mean(img, size)
        return {"median": med, "maximum": mx, "mean": mean}
    return map_slices(valid, fn, ["median", "maximum", "mean"])


def gaussian_filter(valid: DataFrame, sigmas: Sequence[float] = (1.0, 3.0)) -> DataFrame:
    names = [f"g{int(s) if float(s).is_integer() else s}" for s in sigmas]
    return map_slices(valid, lambda img, _r: {n: K.gaussian(img, s) for n, s in zip(names, sigmas)}, names)


def sobel_magnitude(valid: DataFrame) -> DataFrame:
    def fn(img, _r):
        sx, sy, mag = K.sobel(img)
        return {"sx": sx, "sy": sy, "magnitude": mag}
    return map_slices(valid, fn, ["sx", "sy", "magnitude"])


def rotate(valid: DataFrame, angle: float) -> DataFrame:
    return map_slices(valid, lambda img, _r: {"v": K.rotate_nearest(img, angle)}, ["v"])


def affine_resample(valid: DataFrame, A, b) -> DataFrame:
    return map_slices(valid, lambda img, _r: {"v": K.affine(img, A, b)}, ["v"])


def zoom(valid: DataFrame, fy: float, fx: float) -> DataFrame:
    return map_slices_resized(valid, lambda img, _r: K.zoom(img, fy, fx))


def percentile_filter(valid: DataFrame, size: int = 3, p: float = 60.0) -> DataFrame:
    """The ``p``-th percentile of the size x size square around every voxel, in its slice."""
    if size % 2 == 0 or size < 1 or not 0 <= p <= 100:
        raise ValueError("size must be odd and p between 0 and 100")
    return map_slices(valid, lambda img, _r: {"v": K.percentile(img, size, p)}, ["v"])


# ------------------------------------------------------ table operations


def threshold_mask(voxels: DataFrame, bone: float = 145.0, tissue_low: float = 45.0) -> DataFrame:
    is_bone = F.col("v") >= bone
    return voxels.select(*KEY, is_bone.alias("bone"), ((F.col("v") >= tissue_low) & (F.col("v") < bone)).alias("tissue"),
                         F.when(is_bone, F.col("v")).otherwise(F.lit(0.0)).alias("masked_v"))


def image_profile(voxels: DataFrame, images: DataFrame) -> DataFrame:
    stats = voxels.groupBy("image_id").agg(F.count(F.lit(1)).alias("voxels"), F.min("v").alias("v_min"),
                                           F.max("v").alias("v_max"), F.avg("v").alias("v_mean"))
    return images.join(stats, "image_id", "left").select(
        "image_id", "modality", *SHAPE, F.col("tags")["Manufacturer"].alias("manufacturer"),
        F.coalesce("voxels", F.lit(0)).cast("long").alias("voxels"), "v_min", "v_max", "v_mean",
        (F.col("nz") * F.col("dz")).alias("fov_z"), (F.col("ny") * F.col("dy")).alias("fov_y"),
        (F.col("nx") * F.col("dx")).alias("fov_x"), (F.col("dz") / F.col("dy")).alias("aspect_zy"),
        (F.col("dy") / F.col("dx")).alias("aspect_yx"))


def slice_volume(valid: DataFrame, axis: str = "z", index: int | None = None, step: int | None = None,
                 window: tuple[int, int, int, int] | None = None) -> DataFrame:
    """Voxels of one plane (default: the middle one of each image), of every
    n-th plane, or of a (y0, y1, x0, x1) window.

    Slices are chosen before their pixels become rows."""
    if window is not None:
        y0, y1, x0, x1 = window
        return to_voxels(valid).where((F.col("y") >= y0) & (F.col("y") < y1) & (F.col("x") >= x0) & (F.col("x") < x1))
    middle = (F.col({"z": "nz", "y": "ny", "x": "nx", "t": "nt"}[axis]) / 2).cast("int")
    chosen = F.col(axis) % step == 0 if step is not None else F.col(axis) == F.col("_at")
    slices = valid.withColumn("_at", middle if index is None else F.lit(index))
    if axis in ("z", "t"):
        return to_voxels(slices.where(chosen))
    return to_voxels(slices, "_at").where(chosen).drop("_at")


def intensity_histogram(voxels: DataFrame, lo: float = 0.0, hi: float = 255.0, bins: int = 256) -> DataFrame:
    level = F.floor((F.col("v") - lo) * bins / (hi - lo + 1)).cast("int")
    per = voxels.groupBy("image_id", "t").agg(F.count(F.lit(1)).alias("_all"))
    counts = (voxels.where((F.col("v") >= lo) & (F.col("v") <= hi))
              .groupBy("image_id", "t", level.alias("level")).agg(F.count(F.lit(1)).alias("count")))
    grid = per.select("image_id", "t", "_all", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("level"))
    full = grid.join(counts, ["image_id", "t", "level"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0)).cast("long"))
    dens = F.col("count") / F.col("_all")
    w = Window.partitionBy("image_id", "t").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    return full.select("image_id", "t", "level", "count", dens.alias("density"), F.sum(dens).over(w).alias("cdf"))


def center_of_mass(voxels: DataFrame) -> DataFrame:
    g = voxels.groupBy("image_id", "t").agg(F.sum("v").alias("_s"), F.sum(F.col("v") * F.col("z")).alias("_z"),
                                            F.sum(F.col("v") * F.col("y")).alias("_y"),
                                            F.sum(F.col("v") * F.col("x")).alias("_x"))
    return g.select("image_id", "t", *[F.when(F.col("_s") != 0, F.col(f"_{a}") / F.col("_s")).alias(f"c{a}")
                                       for a in "zyx"])


def recenter(voxels: DataFrame, images: DataFrame) -> DataFrame:
    """Translate each volume so its intensity centroid sits at the centre; the
    grid keeps its shape and uncovered positions are 0 (an equi-join of the
    grid with the shifted voxels)."""
    com = center_of_mass(voxels).join(images.select("image_id", "nz", "ny", "nx"), "image_id")
    off = com.select("image_id", "t", *[
        F.coalesce(F.round((F.col(n) - 1) / 2.0 - F.col(f"c{a}")), F.lit(0.0)).cast("int").alias(f"o{a}")
        for a, n in zip("zyx", ["nz", "ny", "nx"])])
    shifted = voxels.join(off, ["image_id", "t"]).select(
        "image_id", "t", (F.col("z") + F.col("oz")).alias("z"), (F.col("y") + F.col("oy")).alias("y"),
        (F.col("x") + F.col("ox")).alias("x"), F.col("v").alias("_nv"))
    return voxels.join(shifted, KEY, "left").select(*KEY, F.coalesce("_nv", F.lit(0.0)).alias("v"))


def region_variance(voxels: DataFrame, labels: DataFrame) -> DataFrame:
    lab = voxels.join(labels.select(*KEY, "label").hint("merge"), KEY, "left")
    per_label = lab.where(F.col("label").isNotNull()).groupBy("image_id", "t", "label").agg(
        F.count(F.lit(1)).alias("voxels"), F.var_pop("v").alias("variance")).withColumn("scope", F.lit("label"))
    all_scope = lab.groupBy("image_id", "t").agg(F.count(F.lit(1)).alias("voxels"), F.var_pop("v").alias("variance")) \
        .withColumn("scope", F.lit("all")).withColumn("label", F.lit(None).cast("int"))
    labelled = lab.where(F.col("label").isNotNull()).groupBy("image_id", "t").agg(
        F.count(F.lit(1)).alias("voxels"), F.var_pop("v").alias("variance")) \
        .withColumn("scope", F.lit("labelled")).withColumn("label", F.lit(None).cast("int"))
    cols = ["image_id", "t", "scope", "label", "voxels", "variance"]
    return all_scope.select(*cols).unionByName(labelled.select(*cols)).unionByName(per_label.select(*cols))


def measure_objects(voxels: DataFrame, labels: DataFrame, images: DataFrame, levels: int = 256) -> DataFrame:
    """Size, volume, intensity centroid and histogram per label, and with label NULL of all labelled voxels.

    Voxels are counted per label and intensity first, so what follows handles
    at most one row per intensity that occurs.  ``histogram`` counts the whole
    intensities below ``levels``; the centroid is NULL where intensities add up to 0."""
    group = ["image_id", "t", "label"]
    per_level = (voxels.join(labels.select(*KEY, "label").hint("merge"), KEY).groupBy(*group, "v")
                 .agg(F.count(F.lit(1)).alias("n"), *[F.sum(a).alias(a) for a in "zyx"]))
    together = (per_level.groupBy("image_id", "t", "v").agg(*[F.sum(c).alias(c) for c in ["n", "z", "y", "x"]])
                .withColumn("label", F.lit(None).cast("int")))
    level = F.col("v").cast("int")
    counted = F.when((F.col("v") == level) & level.between(0, levels - 1), F.struct(level.alias("level"), "n"))
    mass = F.sum(F.col("v") * F.col("n"))
    sizes = per_level.unionByName(together).groupBy(*group).agg(
        F.sum("n").alias("voxels"),
        *[F.when(mass != 0, F.sum(F.col("v") * F.col(a)) / mass).alias(f"c{a}") for a in "zyx"],
        F.map_from_entries(F.collect_list(counted)).alias("_counts"))
    histogram = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)),
                            lambda i: F.coalesce(F.try_element_at("_counts", i), F.lit(0).cast("long")))
    return sizes.join(images.select("image_id", *SPACING), "image_id").select(
        *group, "voxels", (F.col("voxels") * F.col("dz") * F.col("dy") * F.col("dx")).alias("volume"),
        "cz", "cy", "cx", histogram.alias("histogram"))


def central_object(labels: DataFrame, images: DataFrame) -> DataFrame:
    seeds = images.select("image_id", (F.col("nz") / 2).cast("int").alias("z"), (F.col("ny") / 2).cast("int").alias("y"),
                          (F.col("nx") / 2).cast("int").alias("x"))
    seed_labels = labels.join(seeds.hint("shuffle_hash"), ["image_id", "z", "y", "x"]).select("image_id", "t", "label")
    return labels.join(seed_labels.hint("shuffle_hash"), ["image_id", "t", "label"]).select(*KEY, "label")


def region_volume(labels: DataFrame, images: DataFrame, frames: DataFrame) -> DataFrame:
    obj = central_object(labels, images).groupBy("image_id", "t").agg(F.count(F.lit(1)).alias("_n"))
    return (frames.join(obj, ["image_id", "t"], "left").join(images.select("image_id", *SPACING), "image_id")
            .select("image_id", "t", F.coalesce("_n", F.lit(0)).cast("long").alias("voxels"),
                    (F.coalesce("_n", F.lit(0)) * F.col("dz") * F.col("dy") * F.col("dx")).alias("volume")))


def ejection_fraction(volumes: DataFrame) -> DataFrame:
    g = volumes.groupBy("image_id").agg(
        F.min(F.struct((-F.col("volume")).alias("k"), F.col("t"))).alias("_mx"),
        F.min(F.struct(F.col("volume").alias("k"), F.col("t"))).alias("_mn"))
    vmax, vmin = -F.col("_mx.k"), F.col("_mn.k")
    return g.select("image_id", F.col("_mx.t").alias("t_max"), F.col("_mn.t").alias("t_min"),
                    vmax.alias("v_max"), vmin.alias("v_min"), (vmax - vmin).alias("ejection_volume"),
                    F.when(vmax != 0, (vmax - vmin) / vmax).alias("ejection_fraction"))


def bounding_boxes(labels: DataFrame) -> DataFrame:
    return labels.groupBy("image_id", "t", "label").agg(
        F.min("z").alias("z0"), (F.max("z") + 1).alias("z1"), F.min("y").alias("y0"), (F.max("y") + 1).alias("y1"),
        F.min("x").alias("x0"), (F.max("x") + 1).alias("x1"), F.count(F.lit(1)).alias("voxels"))


def crop(voxels: DataFrame, boxes: DataFrame) -> DataFrame:
    """The voxels inside each box (equi-join on image and time, then the box test)."""
    j = voxels.join(boxes, ["image_id", "t"])
    inside = ((F.col("z") >= F.col("z0")) & (F.col("z") < F.col("z1")) & (F.col("y") >= F.col("y0"))
              & (F.col("y") < F.col("y1")) & (F.col("x") >= F.col("x0")) & (F.col("x") < F.col("x1")))
    return j.where(inside).select("image_id", "t", "label", "z", "y", "x", "v")


def _pair_with_first(valid: DataFrame) -> DataFrame:
    """Each slice at t >= 1 with the slice at the same (image, z) at t = 0."""
    first = valid.where("t = 0").select("image_id", "z", F.col("pixels").alias("p0"))
    return valid.where("t >= 1").join(first, ["image_id", "z"])


def image_error(valid: DataFrame) -> DataFrame:
    pairs = _pair_with_first(valid)
    diff = F.zip_with("pixels", "p0", lambda a, b: a.cast("double") - b.cast("double"))
    d = pairs.select("image_id", "t", diff.alias("d"))
    per = d.select("image_id", "t", F.size("d").alias("n"),
                   F.aggregate("d", F.lit(0.0), lambda acc, x: acc + x).alias("s"),
                   F.aggregate("d", F.lit(0.0), lambda acc, x: acc + F.abs(x)).alias("sa"))
    g = per.groupBy("image_id", "t").agg(F.sum("n").alias("voxels"), F.sum("s").alias("s"), F.sum("sa").alias("sa"))
    return g.select("image_id", "t", F.col("voxels").cast("long").alias("voxels"),
                    (F.col("s") / F.col("voxels")).alias("mean_diff"), (F.col("sa") / F.col("voxels")).alias("mae"))


def mask_iou(valid: DataFrame, threshold: float = 150.0) -> DataFrame:
    pairs = _pair_with_first(valid)
    both = F.zip_with("pixels", "p0", lambda a, b: ((a >= threshold) & (b >= threshold)).cast("int"))
    either = F.zip_with("pixels", "p0", lambda a, b: ((a >= threshold) | (b >= threshold)).cast("int"))

    def total(c):
        return F.aggregate(c, F.lit(0).cast("long"), lambda acc, x: acc + x)

    per = pairs.select("image_id", "t", total(both).alias("i"), total(either).alias("u"))
    g = per.groupBy("image_id", "t").agg(F.sum("i").alias("intersection"), F.sum("u").alias("union_count"))
    return g.select("image_id", "t", F.col("intersection").cast("long"), F.col("union_count").cast("long"),
                    F.when(F.col("union_count") > 0, F.col("intersection") / F.col("union_count")).alias("iou"))


def best_registration(valid: DataFrame, threshold: float = 150.0, angles=(-10.0, 0.0, 10.0),
                      shifts=range(-2, 3)) -> DataFrame:
    """Best (angle, dy, dx) per frame against frame 0 by IoU of the masks.

    Every slice pair scores all candidates at once; the per-candidate
    intersections and unions are summed over planes and the best candidate is
    chosen by IoU, then |angle|, |dy| + |dx|, dy, dx."""
    ship_package(valid.sparkSession)
    pairs = _pair_with_first(valid).select("image_id", "t", "z", "ny", "nx", "pixels", "p0")
    cands = [(a, dy, dx) for a in angles for dy in shifts for dx in shifts]

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                m = np.asarray(r.pixels).reshape(r.ny, r.nx) >= threshold
                m0 = np.asarray(r.p0).reshape(r.ny, r.nx) >= threshold
                rotated = {a: K.rotate_nearest(m, a, fill=False).astype(bool) for a in angles}
                for a, dy, dx in cands:
                    mv = K.shift(rotated[a], dy, dx)
                    rows.append((r.image_id, r.t, a, dy, dx, int((mv & m0).sum()), int((mv | m0).sum())))
            if rows:
                yield pd.DataFrame(rows, columns=["image_id", "t", "angle", "dy", "dx", "i", "u"])

    scored = pairs.mapInPandas(run, "image_id long, t int, angle double, dy int, dx int, i long, u long")
    g = scored.groupBy("image_id", "t", "angle", "dy", "dx").agg(F.sum("i").alias("i"), F.sum("u").alias("u"))
    iou = F.when(F.col("u") > 0, F.col("i") / F.col("u")).otherwise(F.lit(0.0))
    key = F.struct((-iou).alias("k0"), F.abs("angle").alias("k1"), (F.abs("dy") + F.abs("dx")).alias("k2"),
                   F.col("dy").alias("k3"), F.col("dx").alias("k4"), F.col("angle"), iou.alias("iou"))
    best = g.groupBy("image_id", "t").agg(F.min(key).alias("_b"))
    return best.select("image_id", "t", F.col("_b.angle").alias("angle"), F.col("_b.k3").alias("dy"),
                       F.col("_b.k4").alias("dx"), F.col("_b.iou").alias("iou"))
