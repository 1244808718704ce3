"""Planar geometry on arrays of coordinates.

A ring is an array of ``[longitude, latitude]`` vertices in either winding order. It is treated as
closed even if its last vertex differs from its first. An edge is a struct of ``x1, y1, x2, y2``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    forall,
    get,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tripmart.functions.numbers import is_finite

# A point's position relative to a ring. Each ray crossing negates it; lying on an edge zeroes it.
OUTSIDE, ON_BORDER, INSIDE = 1, 0, -1


def is_usable_ring(ring: Column) -> Column:
    """Return whether the ring has at least three vertices, all with finite coordinates."""

    def is_valid_vertex(vertex: Column) -> Column:
        return coalesce(
            is_finite(get(vertex, 0)) & is_finite(get(vertex, 1)), lit(False)
        )

    return (array_size(ring) >= 3) & forall(ring, is_valid_vertex)


def outer_ring(geometry: Column) -> Column:
    """Return the exterior ring of a multipolygon's first polygon, or null if it is unusable."""
    ring = get(get(geometry["coordinates"], 0), 0)
    return when(is_usable_ring(ring), ring)


def ring_edges(ring: Column) -> Column:
    """Return the edges of a usable ring, oriented so that ``y1 <= y2``.

    A consistent orientation puts a point on the same side of an edge for both zones that share
    it, and for either winding order of a ring.
    """

    def make_edge(start: Column, end: Column) -> Column:
        return struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    def make_upward_edge(vertex: Column, index: Column) -> Column:
        next_vertex = get(ring, (index + 1) % size(ring))
        return when(
            vertex[1] <= next_vertex[1], make_edge(vertex, next_vertex)
        ).otherwise(make_edge(next_vertex, vertex))

    return transform(ring, make_upward_edge)


def classify_point_in_ring(x: Column, y: Column, edges: Column) -> Column:
    """Classify a point as ``INSIDE``, ``ON_BORDER`` or ``OUTSIDE`` by ray casting (even-odd rule).

    The ray points east. ``edges`` only needs to include the edges that it could intersect.
    """

    def update_position(position: Column, edge: Column) -> Column:
        x1 = edge["x1"]
        y1 = edge["y1"]
        x2 = edge["x2"]
        y2 = edge["y2"]
        cross_product = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        is_on_edge = (cross_product == 0) & x.between(least(x1, x2), greatest(x1, x2))
        return (
            when((y < y1) | (y > y2), position)
            .when((cross_product > 0) & (y < y2), -position)
            .when(is_on_edge, ON_BORDER)
            .otherwise(position)
        )

    return aggregate(edges, lit(OUTSIDE), update_position)


def point_within(x: Column, y: Column, ring: Column) -> Column:
    """Return whether the point is strictly inside the ring, excluding edges and vertices."""
    return classify_point_in_ring(x, y, ring_edges(ring)) == INSIDE


def edge_distance(x: Column, y: Column, edge: Column) -> Column:
    """Return the shortest Euclidean distance from a point to an edge."""
    edge_dx = edge["x2"] - edge["x1"]
    edge_dy = edge["y2"] - edge["y1"]
    point_dx = x - edge["x1"]
    point_dy = y - edge["y1"]
    projection = try_divide(
        point_dx * edge_dx + point_dy * edge_dy, edge_dx**2 + edge_dy**2
    )
    # A zero-length edge gives a null projection, which greatest ignores.
    clamped = least(greatest(projection, lit(0.0)), lit(1.0))
    return sqrt(
        (point_dx - clamped * edge_dx) ** 2 + (point_dy - clamped * edge_dy) ** 2
    )
