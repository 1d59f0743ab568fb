"""Planar geometry on nested coordinate arrays, as JVM-side higher-order functions.

A zone is ``polygons: array<array<array<array<double>>>>``: a list of polygons, each a
list of rings (the first the outer boundary, the rest holes), each ring a list of
``[x, y]`` points. Degrees are treated as planar coordinates. Rings may be closed (last
point equal to the first) or open; every edge from point i to point (i + 1) mod n is used,
which for a closed ring adds only a zero-length edge.

Tests of points take edges instead: polygons of rings of ``struct(ax, ay, bx, by)``. A ring may leave
out edges that no ray from the point to the right can meet.

Everything here is a column expression built from ``aggregate``, ``exists`` and ``forall``, with no
Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pt(ring: Column, i: Column, axis: int) -> Column:
    return F.element_at(F.element_at(ring, i + 1), axis + 1)


def _next(ring: Column, i: Column) -> Column:
    return F.pmod(i + 1, F.size(ring))


def _edge_indices(ring: Column) -> Column:
    return F.sequence(F.lit(0), F.size(ring) - 1)


def ring_area(ring: Column) -> Column:
    """Absolute shoelace area of one ring."""
    def term(acc, i):
        j = _next(ring, i)
        return acc + _pt(ring, i, 0) * _pt(ring, j, 1) - _pt(ring, j, 0) * _pt(ring, i, 1)
    twice = F.aggregate(_edge_indices(ring), F.lit(0.0).cast("double"), term)
    return F.abs(twice) / F.lit(2.0)


def polygon_area(poly: Column) -> Column:
    """Outer ring area minus the areas of the holes."""
    holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
    hole_area = F.aggregate(holes, F.lit(0.0).cast("double"), lambda acc, h: acc + ring_area(h))
    return ring_area(F.element_at(poly, 1)) - hole_area


def zone_area(polygons: Column) -> Column:
    """Sum of the polygon areas of a zone."""
    return F.aggregate(polygons, F.lit(0.0).cast("double"), lambda acc, p: acc + polygon_area(p))


def on_edge(edge: Column, px: Column, py: Column) -> Column:
    """True when the point lies on the edge."""
    ax, ay, bx, by = edge["ax"], edge["ay"], edge["bx"], edge["by"]
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return ((cross == 0) & (px >= F.least(ax, bx)) & (px <= F.greatest(ax, bx))
            & (py >= F.least(ay, by)) & (py <= F.greatest(ay, by)))


def _crosses(edge: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = edge["ax"], edge["ay"], edge["bx"], edge["by"]
    x_at = (bx - ax) * (py - ay) / (by - ay) + ax
    # The division only runs when the edge straddles the ray, so by != ay.
    return F.when((ay > py) != (by > py), px < x_at).otherwise(F.lit(False))


def inside_ring(ring: Column, px: Column, py: Column) -> Column:
    """Ray-casting parity test; a point on the boundary gives an arbitrary answer."""
    crossings = F.aggregate(ring, F.lit(0), lambda n, e: n + F.when(_crosses(e, px, py), 1).otherwise(0))
    return crossings % 2 == 1


def on_ring(ring: Column, px: Column, py: Column) -> Column:
    return F.exists(ring, lambda e: on_edge(e, px, py))


def edges_hold(polygons: Column, px: Column, py: Column) -> Column:
    """One of the polygons contains the point: strictly inside its outer ring, neither inside nor on a hole."""
    def holds(polygon: Column) -> Column:
        holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
        outer = polygon[0]
        return (~on_ring(outer, px, py) & inside_ring(outer, px, py)
                & F.forall(holes, lambda h: ~on_ring(h, px, py) & ~inside_ring(h, px, py)))

    return F.exists(polygons, holds)


def edges_touch(polygons: Column, px: Column, py: Column) -> Column:
    """The point lies on a boundary (outer ring or hole) of one of the polygons."""
    return F.exists(polygons, lambda p: F.exists(p, lambda r: on_ring(r, px, py)))


def _edge_distance(edge: Column, px: Column, py: Column) -> Column:
    ax, ay, bx, by = edge["ax"], edge["ay"], edge["bx"], edge["by"]
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    t = F.when(length2 == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((px - ax) * dx + (py - ay) * dy) / length2)))
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def edges_distance(polygons: Column, px: Column, py: Column) -> Column:
    """Least planar distance from the point to any edge."""
    return F.aggregate(F.flatten(F.flatten(polygons)), F.lit(float("inf")), lambda d, e: F.least(d, _edge_distance(e, px, py)))
