"""Exact nearest-neighbour and radius joins on (latitude, longitude).

A cross join of points and targets costs points x targets.  Instead points
and targets are put in square grid cells; each target is copied to the 3x3
block of cells around it, and each cell's targets are joined to the points of
the cell as lists, so a point stays one row however many targets are near.
A point's best candidate in its block is certainly its nearest target when
it is closer than the cell size ``h``: every target outside the block is
more than ``h`` away.  Points whose best candidate is farther (or that have
none) move on to a coarser grid.  The last level's cells are so large that
every block covers the whole globe, so every point is resolved exactly.

Each level is checkpointed and the loop ends once every point is resolved,
so no level re-runs an earlier one.

Ties are broken by caller-given rank columns (for example the lowest
``place_id``).  Adaptive execution chooses the cell join by the size of its
sides and splits a hot cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugscope.functions.geometry import cell, distance, unit_vector
from plugscope.session import ensure_checkpoint_dir

# Cell sizes are powers of two (cell indices stay exact).  The first level
# is chosen from the targets' density so that a 3x3 block holds about twenty
# targets; each next level is GROWTH times coarser, up to FINAL_LEVEL, at
# which one 3x3 block covers every valid coordinate.
GROWTH = 8.0
FINAL_LEVEL = 512.0
SPHERE_FINAL_LEVEL = 4.0   # for unit vectors
TARGETS_PER_CELL = 2.0
LIST_LENGTH = 500
_MARGIN = 1.0 - 1e-12


def _block(targets: DataFrame, axes: Sequence[str], h: float) -> DataFrame:
    """Each target copied to its own cell and all cells around it."""
    out = targets
    for i, axis in enumerate(axes):
        out = out.withColumn(f"_c{i}", F.explode(F.sequence(cell(axis, h) - 1, cell(axis, h) + 1)))
    return out


def _lists(block: DataFrame, cells: Sequence[str]) -> DataFrame:
    """The targets of each cell as lists ``_near`` of at most LIST_LENGTH."""
    at = F.row_number().over(Window.partitionBy(*cells).orderBy("_t0")) - 1
    return (block.withColumn("_part", F.floor(at / LIST_LENGTH)).groupBy(*cells, "_part")
            .agg(F.collect_list(F.struct(*(c for c in block.columns if c not in cells))).alias("_near")).drop("_part"))


def _in_cells(points: DataFrame, axes: Sequence[str], h: float) -> DataFrame:
    return points.withColumns({f"_c{i}": cell(axis, h) for i, axis in enumerate(axes)})


def target_stats(targets: DataFrame, lat: str, lon: str) -> tuple[int, float]:
    """(row count, area in square degrees of the targets' bounding box): one small job."""
    row = targets.agg(F.count(F.lit(1)).alias("n"), F.min(lat).alias("a"), F.max(lat).alias("b"),
                      F.min(lon).alias("c"), F.max(lon).alias("d")).first()
    if not row["n"]:
        return 0, 0.0
    return int(row["n"]), max((row["b"] - row["a"]) * (row["d"] - row["c"]), 1e-6)


def grid_levels(count: int, area: float, final: float = FINAL_LEVEL) -> list[float]:
    """Cell sizes from a density-based first level, growing to ``final``."""
    if count <= 0:
        return [final]
    ideal = math.sqrt(TARGETS_PER_CELL * area / count)
    h = 2.0 ** math.ceil(math.log2(max(ideal, final * 2.0 ** -19)))
    levels = []
    while h < final:
        levels.append(h)
        h *= GROWTH
    return [*levels, final]


def nearest(points: DataFrame, targets: DataFrame, *, key: Sequence[str],
            lat: str = "latitude", lon: str = "longitude",
            target_lat: str = "lat", target_lon: str = "lon",
            rank: Sequence[str] = (), carry: Sequence[str] = (),
            levels: Sequence[float] | None = None) -> DataFrame:
    """For each point (unique by ``key``) its nearest target.

    Returns ``key``, the ``rank`` and ``carry`` columns of the nearest target
    (ties to the least ``rank``) and ``distance``.  Points without any target
    (an empty target table) get NULLs.  Point coordinates must be non-NULL.

    Each level's best candidates are checkpointed to the shared folder and
    the loop stops once no point is left, so a level never re-runs an
    earlier one and coarse levels only see the few far points.
    """
    key, tcols = list(key), [*rank, *[c for c in carry if c not in rank]]
    tgt = (targets.where(F.col(target_lat).isNotNull() & F.col(target_lon).isNotNull())
           .select(F.col(target_lat).alias("_t0"), F.col(target_lon).alias("_t1"), *tcols))
    levels = levels or grid_levels(*target_stats(tgt, "_t0", "_t1"))
    pts = points.select(*key, F.col(lat).alias("_p0"), F.col(lon).alias("_p1"))
    return _search(pts, tgt, 2, key, tcols, levels)


def nearest_on_sphere(points: DataFrame, targets: DataFrame, *, key: Sequence[str],
                      lat: str = "latitude", lon: str = "longitude",
                      rank: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """Like :func:`nearest`, by great-circle distance: ``distance`` is in radians.

    Points and targets become unit vectors, whose straight distance grows with
    the great-circle distance, so cells of space serve the poles and the date
    line like any other place.  Both sides name their coordinates alike.
    """
    key, tcols = list(key), [*rank, *[c for c in carry if c not in rank]]
    tgt = (targets.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
           .select(*(v.alias(f"_t{i}") for i, v in enumerate(unit_vector(lat, lon))), F.col(lat).alias("_lat"),
                   F.col(lon).alias("_lon"), *tcols))
    count, square_degrees = target_stats(tgt, "_lat", "_lon")
    levels = grid_levels(count, square_degrees * math.radians(1) ** 2, SPHERE_FINAL_LEVEL)
    pts = points.select(*key, *(v.alias(f"_p{i}") for i, v in enumerate(unit_vector(lat, lon))))
    found = _search(pts, tgt.drop("_lat", "_lon"), 3, key, tcols, levels)
    return found.withColumn("distance", 2 * F.asin(F.when(F.col("distance") > 2, 1.0).otherwise(F.col("distance") / 2)))


def _search(points: DataFrame, targets: DataFrame, dims: int, key: list[str], tcols: list[str],
            levels: Sequence[float]) -> DataFrame:
    """The nearest of ``targets`` (coordinates _t0, _t1, ...) to each of ``points``
    (_p0, _p1, ...), level by level."""
    ensure_checkpoint_dir(points.sparkSession)
    at, to, cells = ([f"{c}{i}" for i in range(dims)] for c in ("_p", "_t", "_c"))
    # Of targets at one position only the first can be the nearest.
    sites = targets.groupBy(*to).agg(F.min(F.struct(*tcols)).alias("_r")) if tcols else targets.distinct()

    def candidate(t: Column) -> Column:
        d2 = (F.col(at[0]) - t[to[0]]) * (F.col(at[0]) - t[to[0]])
        for p, q in zip(at[1:], to[1:]):
            d2 += (F.col(p) - t[q]) * (F.col(p) - t[q])
        return F.struct(d2.alias("_d2"), *(t["_r"][c].alias(c) for c in tcols))

    # The rows are few and would be put in one task or two, but each has many targets to look at.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending = points
    resolved: list[DataFrame] = []
    for i, h in enumerate(levels):
        last = i == len(levels) - 1
        cand = _in_cells(pending, at, h).repartition(tasks, *cells).join(_lists(_block(sites, to, h), cells), on=cells, how="left")
        best = (cand.select(*key, *at, F.array_min(F.transform("_near", candidate)).alias("_b"))
                .groupBy(*key, *at).agg(F.min("_b").alias("_b")))
        if last:
            resolved.append(best)
            break
        best = best.withColumn("_ok", F.coalesce(F.col("_b._d2") < F.lit(h * h * _MARGIN), F.lit(False)))
        best = best.checkpoint(eager=True)
        resolved.append(best.where("_ok").drop("_ok"))
        pending = best.where(~F.col("_ok")).select(*key, *at)
        if pending.isEmpty():
            break
    out = resolved[0]
    for part in resolved[1:]:
        out = out.unionByName(part)
    return out.select(*key, *[F.col(f"_b.{c}").alias(c) for c in tcols],
                      F.sqrt(F.col("_b._d2")).alias("distance"))


def within_radius(points: DataFrame, targets: DataFrame, radius: float, *,
                  key: Sequence[str], lat: str = "latitude", lon: str = "longitude",
                  target_lat: str = "lat", target_lon: str = "lon",
                  carry: Sequence[str] = ()) -> DataFrame:
    """All (point, target) pairs at distance <= ``radius`` (inclusive).

    Cells are slightly larger than the radius so that every pair within the
    radius is in adjacent cells despite rounding.
    """
    pairs, near = _neighbours(points, targets, radius, key, (lat, lon), (target_lat, target_lon), carry)
    return (pairs[0].join(pairs[1], on=["_c0", "_c1"], how="inner").where(near)
            .select(*key, *carry, distance("_p0", "_p1", "_t0", "_t1").alias("distance")))


def with_any_within(points: DataFrame, targets: DataFrame, radius: float, *,
                    key: Sequence[str], lat: str = "latitude", lon: str = "longitude",
                    target_lat: str = "lat", target_lon: str = "lon") -> DataFrame:
    """The ``key`` of each point with a target at distance <= ``radius``.

    The search for a point stops at its first match, so any number of targets
    around it gives one row.
    """
    pairs, near = _neighbours(points, targets, radius, key, (lat, lon), (target_lat, target_lon), ())
    cells = (pairs[0]["_c0"] == pairs[1]["_c0"]) & (pairs[0]["_c1"] == pairs[1]["_c1"])
    return pairs[0].join(pairs[1].distinct(), on=cells & near, how="left_semi").select(*key)


def with_any_on_sphere(points: DataFrame, targets: DataFrame, radius: float, *, key: Sequence[str],
                       lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Like :func:`with_any_within`, by great-circle distance: ``radius`` is in
    radians.  Both sides name their coordinates alike."""
    chord = 2 * math.sin(min(radius, math.pi) / 2)
    h = chord * (1.0 + 1e-6)
    known = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    at, to = (df.where(known).select(*kept, *(v.alias(f"{c}{i}") for i, v in enumerate(unit_vector(lat, lon))))
              for df, c, kept in ((points, "_p", key), (targets, "_t", ())))
    pts = _in_cells(at, ["_p0", "_p1", "_p2"], h)
    block = _block(to.distinct(), ["_t0", "_t1", "_t2"], h)
    near = sum((F.pow(F.col(f"_p{i}") - F.col(f"_t{i}"), 2) for i in range(3)), F.lit(0.0)) <= F.lit(chord * chord)
    for i in range(3):
        near &= pts[f"_c{i}"] == block[f"_c{i}"]
    return pts.join(block, on=near, how="left_semi").select(*key)


def _neighbours(points: DataFrame, targets: DataFrame, radius: float, key: Sequence[str], at: tuple[str, str],
                to: tuple[str, str], carry: Sequence[str]):
    """Points and targets by grid cell, and the condition on their distance."""
    h = radius * (1.0 + 1e-6)

    def placed(df: DataFrame, columns: tuple[str, str], name: str, kept: Sequence[str]) -> DataFrame:
        lat, lon = (F.col(c) for c in columns)
        return df.where(lat.isNotNull() & lon.isNotNull()).select(*kept, lat.alias(f"{name}0"), lon.alias(f"{name}1"))

    pts = _in_cells(placed(points, at, "_p", key), ["_p0", "_p1"], h)
    block = _block(placed(targets, to, "_t", carry), ["_t0", "_t1"], h)
    return (pts, block), distance("_p0", "_p1", "_t0", "_t1") <= F.lit(radius)
