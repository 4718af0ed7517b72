"""NumPy kernels applied to one decoded slice or one volume at a time.

Spark partitions the slices and volumes and calls these inside Arrow-batched
pandas steps; a slice or a volume is bounded by its image header, not by the
size of the collection.
"""

from __future__ import annotations

import math

import numpy as np

SMOOTH = np.full((3, 3), 0.11)
# edge kernel rows for dy = -1, 0, 1
EDGE = np.array([[1.0, 1.0, 1.0], [0.0, 0.0, 0.0], [-1.0, -1.0, -1.0]])
SOBEL_SIDE = np.array([1.0, 2.0, 1.0])


def reflect_pad(img: np.ndarray, r: int) -> np.ndarray:
    """Pad by ``r`` with border reflection: index -1 reads 0, n reads n-1."""
    return np.pad(img, r, mode="symmetric")


def convolve3(img: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """out(y, x) = sum w(dy, dx) * v(y - dy, x - dx) with reflected borders."""
    p = reflect_pad(img, 1)
    ny, nx = img.shape
    out = np.zeros_like(img, dtype=float)
    for dy in (-1, 0, 1):
        for dx in (-1, 0, 1):
            out += kernel[dy + 1, dx + 1] * p[1 - dy:1 - dy + ny, 1 - dx:1 - dx + nx]
    return out


def neighbourhood_stack(img: np.ndarray, size: int = 3) -> np.ndarray:
    r = size // 2
    p = reflect_pad(img, r)
    ny, nx = img.shape
    return np.stack([p[r + dy:r + dy + ny, r + dx:r + dx + nx]
                     for dy in range(-r, r + 1) for dx in range(-r, r + 1)])


def median_max_mean(img: np.ndarray, size: int = 3):
    st = neighbourhood_stack(img, size)
    return np.median(st, axis=0), st.max(axis=0), st.mean(axis=0)


def gaussian(img: np.ndarray, sigma: float) -> np.ndarray:
    r = int(math.floor(4 * sigma + 0.5))
    k = np.arange(-r, r + 1)
    w = np.exp(-k * k / (2 * sigma * sigma))
    w /= w.sum()
    ny, nx = img.shape
    p = np.pad(img.astype(float), ((r, r), (0, 0)), mode="symmetric")
    tmp = sum(w[i] * p[i:i + ny, :] for i in range(2 * r + 1))
    p = np.pad(tmp, ((0, 0), (r, r)), mode="symmetric")
    return sum(w[i] * p[:, i:i + nx] for i in range(2 * r + 1))


def sobel(img: np.ndarray):
    p = reflect_pad(img.astype(float), 1)
    ny, nx = img.shape

    def at(dy, dx):
        return p[1 + dy:1 + dy + ny, 1 + dx:1 + dx + nx]

    sy = sum(SOBEL_SIDE[dx + 1] * (at(1, dx) - at(-1, dx)) for dx in (-1, 0, 1))
    sx = sum(SOBEL_SIDE[dy + 1] * (at(dy, 1) - at(dy, -1)) for dy in (-1, 0, 1))
    return sx, sy, np.sqrt(sx * sx + sy * sy)


def round_half_away(a):
    return np.sign(a) * np.floor(np.abs(a) + 0.5)


def rotate_nearest(img: np.ndarray, angle_deg: float, fill=0.0) -> np.ndarray:
    """Rotate about the centre, counter-clockwise with y down and x right:
    the output pixel takes the source at its position rotated by -angle."""
    ny, nx = img.shape
    cy, cx = (ny - 1) / 2.0, (nx - 1) / 2.0
    th = math.radians(angle_deg)
    y, x = np.mgrid[0:ny, 0:nx].astype(float)
    dy, dx = y - cy, x - cx
    # rotation by -angle in a y-down frame (screen counter-clockwise by +angle)
    sy = cy + dy * math.cos(th) + dx * math.sin(th)
    sx = cx - dy * math.sin(th) + dx * math.cos(th)
    iy, ix = round_half_away(sy).astype(int), round_half_away(sx).astype(int)
    inside = (iy >= 0) & (iy < ny) & (ix >= 0) & (ix < nx)
    out = np.full(img.shape, fill, dtype=img.dtype if img.dtype == bool else float)
    out[inside] = img[iy[inside], ix[inside]]
    return out


def bilinear(img: np.ndarray, ys: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Bilinear samples at (ys, xs), all inside [0, n-1]."""
    ny, nx = img.shape
    y0 = np.clip(np.floor(ys).astype(int), 0, ny - 1)
    x0 = np.clip(np.floor(xs).astype(int), 0, nx - 1)
    y1, x1 = np.minimum(y0 + 1, ny - 1), np.minimum(x0 + 1, nx - 1)
    fy, fx = ys - y0, xs - x0
    return ((1 - fy) * (1 - fx) * img[y0, x0] + (1 - fy) * fx * img[y0, x1]
            + fy * (1 - fx) * img[y1, x0] + fy * fx * img[y1, x1])


def affine(img: np.ndarray, A, b) -> np.ndarray:
    ny, nx = img.shape
    y, x = np.mgrid[0:ny, 0:nx].astype(float)
    ys = A[0][0] * y + A[0][1] * x + b[0]
    xs = A[1][0] * y + A[1][1] * x + b[1]
    inside = (ys >= 0) & (ys <= ny - 1) & (xs >= 0) & (xs <= nx - 1)
    out = np.zeros(img.shape)
    out[inside] = bilinear(img.astype(float), ys[inside], xs[inside])
    return out


def zoom(img: np.ndarray, fy: float, fx: float) -> np.ndarray:
    ny, nx = img.shape
    my = int(round_half_away(ny * fy))
    mx = int(round_half_away(nx * fx))
    ys = np.arange(my) * ((ny - 1) / (my - 1)) if my > 1 else np.zeros(max(my, 0))
    xs = np.arange(mx) * ((nx - 1) / (mx - 1)) if mx > 1 else np.zeros(max(mx, 0))
    yy, xx = np.meshgrid(ys, xs, indexing="ij")
    return bilinear(img.astype(float), yy, xx)


def shift(mask: np.ndarray, dy: int, dx: int) -> np.ndarray:
    out = np.zeros_like(mask)
    ny, nx = mask.shape
    ys, yd = (slice(0, ny - dy), slice(dy, ny)) if dy >= 0 else (slice(-dy, ny), slice(0, ny + dy))
    xs, xd = (slice(0, nx - dx), slice(dx, nx)) if dx >= 0 else (slice(-dx, nx), slice(0, nx + dx))
    out[yd, xd] = mask[ys, xs]
    return out


def percentile(img: np.ndarray, size: int, p: float, cells: int = 4_000_000) -> np.ndarray:
    """The value at position floor(n * p / 100) of the n = size * size sorted values around each pixel.

    Every column keeps a histogram of its last ``size`` rows; running sums of
    these give the histogram of any window, so the cost per pixel depends on the
    number of distinct values and not on the window.  Strips of columns keep the
    histograms below ``cells`` counts."""
    r, n = size // 2, size * size
    rank = min(int(n * p // 100), n - 1)
    values, level = np.unique(img, return_inverse=True)
    level = np.pad(level.reshape(img.shape), r, mode="symmetric")
    ny, nx = img.shape
    out = np.empty(img.shape)
    width = max(1, cells // len(values) - 2 * r)
    for left in range(0, nx, width):
        strip = level[:, left:min(left + width, nx) + 2 * r]
        at = np.arange(strip.shape[1])
        columns = np.zeros((len(at) + 1, len(values)), np.int64)  # an empty one in front
        for y in range(ny + 2 * r):
            np.add.at(columns, (at + 1, strip[y]), 1)
            if y >= 2 * r:
                summed = np.cumsum(columns, axis=0)
                below = np.cumsum(summed[size:] - summed[:-size], axis=1)
                out[y - 2 * r, left:left + width] = values[(below <= rank).sum(axis=1)]
                np.add.at(columns, (at + 1, strip[y - 2 * r]), -1)
    return out


# ------------------------------------------------------------- stacks of planes


def spread(distance: np.ndarray, axis: int) -> np.ndarray:
    """The smallest ``distance[q] + |p - q|`` for every position p along an axis."""
    shape = [1] * distance.ndim
    shape[axis] = -1
    at = np.arange(distance.shape[axis]).reshape(shape)
    before = at + np.minimum.accumulate(distance - at, axis=axis)
    after = np.flip(np.minimum.accumulate(np.flip(distance + at, axis), axis=axis), axis) - at
    return np.minimum(before, after)


def dilate(mask: np.ndarray, present: np.ndarray, steps: int) -> np.ndarray:
    """``steps`` dilations over face neighbours: all voxels within that city-block distance.

    Absent planes are never set, so nothing spreads through them."""
    distance = spread(spread(np.where(mask, 0, mask.size + steps), 1), 2)
    for stack in np.split(np.arange(len(mask)), np.flatnonzero(np.diff(present)) + 1):
        if present[stack[0]]:
            distance[stack] = spread(distance[stack], 0)
    return (distance <= steps) & present[:, None, None]


def erode(mask: np.ndarray, steps: int, axes: tuple[int, ...]) -> np.ndarray:
    """``steps`` erosions over the face neighbours along ``axes``; everything outside is unset."""
    padding = [(1, 1) if axis in axes else (0, 0) for axis in range(3)]
    distance = np.where(np.pad(mask, padding), mask.size + steps, 0)
    for axis in axes:
        distance = spread(distance, axis)
    inside = tuple(slice(before, before + n) for (before, _), n in zip(padding, mask.shape))
    return distance[inside] > steps


def smallest_reachable(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes the smallest node it is linked with by edges a - b, over any number of them."""
    root = np.arange(count)
    while a.size:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(further := root[root], root):
            root = further
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def first_voxels(mask: np.ndarray) -> np.ndarray:
    """For each set voxel, in raster order, the flat index of the first voxel of its face-connected component."""
    number = np.cumsum(mask).reshape(mask.shape) - 1
    ends = []
    for axis in range(3):
        here, there = np.moveaxis(mask, axis, 0)[:-1], np.moveaxis(mask, axis, 0)[1:]
        both, ids = here & there, np.moveaxis(number, axis, 0)
        ends.append((ids[:-1][both], ids[1:][both]))
    a, b = (np.concatenate(side) for side in zip(*ends))
    return np.flatnonzero(mask)[smallest_reachable(int(mask.sum()), a, b)]


def nearest_on_lines(squared: np.ndarray, step: float) -> np.ndarray:
    """The smallest ``squared[q] + ((p - q) * step) ** 2`` for every position p of each row.

    The lower envelope of one parabola per position, built and read in one pass
    each.  All rows advance together; each parabola is added and dropped once,
    so time and memory grow with the number of positions."""
    rows, n = squared.shape
    place = np.zeros((rows, n + 1), np.int64)  # vertex of each parabola of the envelope
    begin = np.full((rows, n + 2), np.inf)  # where it becomes the lowest
    top = np.full(rows, -1)
    for q in range(n):
        open_ = np.flatnonzero(np.isfinite(squared[:, q]))
        while open_.size:
            last = place[open_, top[open_]]
            with np.errstate(divide="ignore", invalid="ignore"):
                cross = ((squared[open_, q] - squared[open_, last]) / step ** 2 + q * q - last * last) / (2 * (q - last))
            cross[top[open_] < 0] = -np.inf
            hidden = (top[open_] >= 0) & (cross <= begin[open_, top[open_]])
            done = open_[~hidden]
            top[done] += 1
            place[done, top[done]], begin[done, top[done]] = q, cross[~hidden]
            open_ = open_[hidden]
            top[open_] -= 1
    begin[np.arange(rows), top + 1] = np.inf
    out = np.full((rows, n), np.inf)
    some = np.flatnonzero(top >= 0)
    at = np.zeros(len(some), np.int64)
    for p in range(n):
        behind = np.flatnonzero(begin[some, at + 1] <= p)
        while behind.size:
            at[behind] += 1
            behind = behind[begin[some[behind], at[behind] + 1] <= p]
        q = place[some, at]
        out[some, p] = squared[some, q] + ((p - q) * step) ** 2
    return out


def plane_distances(mask: np.ndarray, dy: float, dx: float) -> np.ndarray:
    """Squared distance from each pixel to the nearest unset one of the plane, infinite if there is none."""
    along_rows = nearest_on_lines(np.where(mask, np.inf, 0.0), dx)
    return nearest_on_lines(along_rows.T.copy(), dy).T


class ShiftOverlaps:
    """Overlap of a moving mask with a fixed one for all shifts at once, added up over planes.

    The Fourier transform of a plane turns the sums over all shifted positions
    into products; one transform back gives the counts for every shift."""

    def __init__(self, ny: int, nx: int):
        self.shape, self.size, self.fixed = (2 * ny - 1, 2 * nx - 1), (ny, nx), 0
        self.inside = np.fft.rfft2(np.ones((ny, nx)), self.shape)
        self.both = np.zeros(self.inside.shape, complex)
        self.moving = np.zeros(self.inside.shape, complex)

    def add(self, moving: np.ndarray, fixed: np.ndarray) -> None:
        turned = np.conj(np.fft.rfft2(moving, self.shape))
        self.both += turned * np.fft.rfft2(fixed, self.shape)
        self.moving += turned
        self.fixed += int(fixed.sum())

    def iou(self) -> np.ndarray:
        """Intersection over union at [dy + ny - 1, dx + nx - 1]; 0 where both masks are empty."""
        counts = [np.rint(np.fft.irfft2(f, self.shape)) for f in (self.both, self.moving * self.inside)]
        both, kept = (np.roll(c, (self.size[0] - 1, self.size[1] - 1), (0, 1)) for c in counts)
        union = kept + self.fixed - both
        return np.divide(both, union, out=np.zeros(self.shape), where=union > 0)
