"""Finding the zones around points with a grid of cells.

The zones' extent is cut into cells, and each cell lists the zones that reach it. A cell that lies wholly
inside a zone says so, and its points need no geometry. A cell on a zone's border carries the few edges that
decide about its points: those it meets, and those beside it that a ray to the right can cross. Points then find
their zones by an equality join on the cell, whatever the number and detail of the zones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from .broadcast import broadcast_if_small
from .storage import stored

#: Cells along each side of the zones' extent.
SIDE = 128
#: Share of a cell by which borders are widened, so that rounding puts no point beside a border it lies on.
MARGIN = 1e-6

EDGES = "array<array<array<struct<ax:double,ay:double,bx:double,by:double>>>>"
ZONE = f"struct<priority:int,feature_id:string,borough:string,whole:boolean,polygons:{EDGES}>"


@dataclass(frozen=True)
class Grid:
    """Cells of ``width`` by ``height`` from the corner ``(x, y)``, ``SIDE`` along each side."""

    x: float
    y: float
    width: float
    height: float

    def cell(self, px: Column, py: Column) -> list[Column]:
        """Column and row of a point's cell, null outside the grid or without coordinates."""
        across, up = (px - self.x) / self.width, (py - self.y) / self.height
        inside = (across >= 0) & (across < SIDE) & (up >= 0) & (up < SIDE)
        return [F.when(inside, F.floor(v)).cast("int") for v in (across, up)]


def _edges(ring: list) -> np.ndarray:
    points = np.array(ring, dtype=np.float64)[:, :2]
    return np.hstack([points, np.roll(points, -1, axis=0)])


def _inside(edges: np.ndarray, px: np.ndarray, py: np.ndarray) -> np.ndarray:
    """Whether each point lies in the ring, by the edges that a ray to the right crosses."""
    inside = np.zeros(px.shape, dtype=bool)
    for ax, ay, bx, by in edges[edges[:, 1] != edges[:, 3]]:
        inside ^= ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)
    return inside


def cells_of_zone(polygons: list, grid: Grid, reach: float) -> Iterator[tuple[int, int, bool, list]]:
    """``(column, row, whole, polygons as edges)`` of each cell within ``reach`` of the zone.

    ``whole`` cells lie inside the zone and over ``reach`` away from its border; they carry no edges.
    """
    rings = [[_edges(ring) for ring in polygon if ring] for polygon in polygons]
    rings = [polygon for polygon in rings if polygon]
    if not rings:
        return
    wide, high = reach + MARGIN * grid.width, reach + MARGIN * grid.height
    left, low = grid.x + np.arange(SIDE) * grid.width - wide, grid.y + np.arange(SIDE) * grid.height - high
    right, top = left + grid.width + 2 * wide, low + grid.height + 2 * high
    border = np.zeros((SIDE, SIDE), dtype=bool)
    for ax, ay, bx, by in np.concatenate([e for polygon in rings for e in polygon]):
        # cells whose widened box overlaps the edge's box, and which its line does not pass on one side
        i = np.flatnonzero((right >= min(ax, bx)) & (left <= max(ax, bx)))[:, None]
        j = np.flatnonzero((top >= min(ay, by)) & (low <= max(ay, by)))[None, :]
        off = (bx - ax) * ((low[j] + top[j]) / 2 - ay) - (by - ay) * ((left[i] + right[i]) / 2 - ax)
        span = abs(bx - ax) * (top[j] - low[j]) / 2 + abs(by - ay) * (right[i] - left[i]) / 2
        border[i, j] |= np.abs(off) <= span * (1 + MARGIN)
    px, py = np.meshgrid((left + right) / 2, (low + top) / 2, indexing="ij")
    inside = np.zeros((SIDE, SIDE), dtype=bool)
    for outer, *holes in rings:
        own = _inside(outer, px, py)
        for hole in holes:
            own &= ~_inside(hole, px, py)
        inside |= own
    for i, j in np.argwhere(border | inside).tolist():
        if not border[i, j]:
            yield i, j, True, []
            continue
        needed = [[e[(np.maximum(e[:, 1], e[:, 3]) >= low[j]) & (np.minimum(e[:, 1], e[:, 3]) <= top[j])
                     & (np.maximum(e[:, 0], e[:, 2]) >= left[i])] for e in polygon] for polygon in rings]
        yield i, j, False, [[[dict(zip(("ax", "ay", "bx", "by"), edge)) for edge in ring.tolist()] for ring in polygon]
                            for polygon in needed if len(polygon[0])]


def build_grid(zones: DataFrame, reach: float = 0.0) -> tuple[Grid, DataFrame] | None:
    """The grid over ``zones`` and its cells: ``cell_x``, ``cell_y`` and ``zones``, in order of ``priority``.

    ``zones`` has ``priority``, ``feature_id``, ``borough`` and ``polygons``. None if there is no zone. A cell
    lists the zones within ``reach`` of it.
    """
    zones = stored(zones.select("priority", "feature_id", "borough", "polygons"), "zones")
    points = zones.select(F.explode(F.flatten(F.flatten("polygons"))).alias("p"))
    x, y = F.element_at("p", 1), F.element_at("p", 2)
    box = points.agg(F.min(x), F.min(y), F.max(x), F.max(y)).first()
    if box[0] is None:
        return None
    room = max(reach, 1e-9) * 1.001
    grid = Grid(box[0] - room, box[1] - room, (box[2] - box[0] + 2 * room) / SIDE, (box[3] - box[1] + 2 * room) / SIDE)
    schema = f"cell_x int, cell_y int, zone {ZONE}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for zone in batch.to_pylist():
                polygons = zone.pop("polygons")
                cells = [{"cell_x": i, "cell_y": j, "zone": {**zone, "whole": whole, "polygons": edges}}
                         for i, j, whole, edges in cells_of_zone(polygons or [], grid, reach)]
                if cells:
                    yield pa.RecordBatch.from_pylist(cells, schema=arrow)

    edge = pa.struct([(c, pa.float64()) for c in ("ax", "ay", "bx", "by")])
    arrow = pa.schema([("cell_x", pa.int32()), ("cell_y", pa.int32()), ("zone", pa.struct(
        [("priority", pa.int32()), ("feature_id", pa.string()), ("borough", pa.string()), ("whole", pa.bool_()),
         ("polygons", pa.list_(pa.list_(pa.list_(edge))))]))])
    cells = zones.mapInArrow(run, schema)
    return grid, cells.groupBy("cell_x", "cell_y").agg(F.array_sort(F.collect_list("zone")).alias("zones"))


def with_near_zones(points: DataFrame, zones: DataFrame, x: str, y: str, reach: float = 0.0) -> DataFrame:
    """``points`` with ``_zones``, the zones within ``reach`` of their cell in order of priority; null if there are none."""
    built = build_grid(zones, reach)
    if built is None:
        return points.withColumn("_zones", F.lit(None).cast(f"array<{ZONE}>"))
    grid, cells = built
    cell_x, cell_y = grid.cell(F.col(x), F.col(y))
    listed = cells.select(F.col("cell_x").alias("_cell_x"), F.col("cell_y").alias("_cell_y"), F.col("zones").alias("_zones"))
    return points.join(broadcast_if_small(stored(listed, "zone-grid")), (cell_x == F.col("_cell_x")) & (cell_y == F.col("_cell_y")),
                       "left").drop("_cell_x", "_cell_y")


def zone_holds(zone: Column, x: Column, y: Column) -> Column:
    """Whether a zone listed for the point's cell strictly contains the point."""
    return zone["whole"] | G.edges_hold(zone["polygons"], x, y)
