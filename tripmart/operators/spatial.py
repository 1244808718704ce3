"""Point-in-polygon and nearest-polygon joins, implemented as equi-joins on grid cells.

Shapes are split into edges and indexed by cell. Each point is compared only with the few edges
indexed under its cell, and as long as the index passes the broadcast check, points are matched
without a shuffle. Geometry is planar.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from tripmart.functions import geometry
from tripmart.functions.keys import numeric_id
from tripmart.functions.numbers import is_finite
from tripmart.operators.joins import Lookup

DEFAULT_MAX_DISTANCE = 0.01
# Distances in degrees that differ by no more than this count as equal.
DISTANCE_TOLERANCE = 1e-12

# Rays are cast eastward, so containment tests are fastest with wide, flat cells.
_CELL_ASPECT = 8
_QUARTILES = [0.0, 0.25, 0.75, 1.0]

_RING_KEY = ("feed_pos", "polygon", "ring")


@dataclass(frozen=True)
class _Axis:
    """A grid axis divided into equal-width bins. The first and last bins are unbounded."""

    origin: float
    step: float
    steps: int

    @classmethod
    def covering(cls, low: float, high: float, step: float, margin: float) -> "_Axis":
        margin += 2 * step
        return cls(low - margin, step, math.ceil((high - low + 2 * margin) / step))

    def index(self, coordinate: Column) -> Column:
        position = greatest((coordinate - self.origin) / self.step, lit(0.0))
        return floor(least(position, lit(self.steps - 1.0)))

    def indexes(self, low: Column, high: Column) -> Column:
        return sequence(self.index(low), self.index(high))

    def centre(self, index: Column) -> Column:
        """Return the midpoint of a bin, or null for the two unbounded bins."""
        return when(
            index.between(1, self.steps - 2), (index + 0.5) * self.step + self.origin
        )


def _range_without_outliers(quartiles: list[float] | None) -> tuple[float, float]:
    """Clip a coordinate's range to the IQR fences so that outliers do not stretch the grid."""
    minimum, q1, q3, maximum = quartiles or [0.0] * len(_QUARTILES)
    margin = 1.5 * (q3 - q1)
    return max(minimum, q1 - margin), min(maximum, q3 + margin)


@dataclass(frozen=True)
class _Grid:
    x: _Axis
    y: _Axis

    @classmethod
    def fit(cls, edges: DataFrame, aspect: float = 1, reach: float = 0) -> "_Grid":
        """Fit a grid to the edges. Cells shrink as the edge count grows, down to ``reach / 2``."""
        edge_count, x_quartiles, y_quartiles = edges.agg(
            count("*"),
            percentile_approx("edge.x1", _QUARTILES, 1000),
            percentile_approx("edge.y1", _QUARTILES, 1000),
        ).first()
        (west, east), (south, north) = _range_without_outliers(
            x_quartiles
        ), _range_without_outliers(y_quartiles)
        span = max(east - west, north - south) or 1.0
        step = max(span / (2 * math.sqrt(edge_count or 1)), reach / 2)
        return cls(
            _Axis.covering(west, east, step * aspect, reach),
            _Axis.covering(south, north, step, reach),
        )

    def _cell(self, column: Column, row: Column) -> Column:
        return row * self.x.steps + column

    def locate(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cell``, which is null unless both coordinates are finite."""
        x, y = col("longitude"), col("latitude")
        cell = self._cell(self.x.index(x), self.y.index(y))
        return points.withColumn("cell", when(is_finite(x) & is_finite(y), cell))

    def cover(
        self, edges: DataFrame, west: Column, east: Column, south: Column, north: Column
    ) -> DataFrame:
        """Explode each edge into one row per ``cell`` that overlaps the given bounding box."""
        return (
            edges.withColumn("row", explode(self.y.indexes(south, north)))
            .withColumn("column", explode(self.x.indexes(west, east)))
            .withColumn("cell", self._cell(col("column"), col("row")))
        )


def _explode_edges(shapes: DataFrame, outer_only: bool) -> DataFrame:
    """Return one row per ``edge`` of each usable ring, with the ring's minimum x as ``west``."""
    rings = shapes.select(
        "feed_pos", posexplode("the_geom.coordinates").alias("polygon", "rings")
    ).select("feed_pos", "polygon", posexplode("rings").alias("ring", "vertices"))
    if outer_only:
        rings = rings.filter((col("polygon") == 0) & (col("ring") == 0))
    vertices = col("vertices")
    usable_rings = rings.filter(geometry.is_usable_ring(vertices))
    return usable_rings.withColumn("west", array_min(vertices)[0]).select(
        *_RING_KEY, "west", explode(geometry.ring_edges(vertices)).alias("edge")
    )


def _with_ring_sides(points: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``sides``: whether the point is inside, outside or on the boundary of each nearby ring.

    For each cell and ring, the index holds the edges that an eastward ray from within the cell
    could intersect.
    """
    grid = _Grid.fit(edges, aspect=_CELL_ASPECT)
    cell_edges = grid.cover(
        edges,
        col("west"),
        greatest("edge.x1", "edge.x2"),
        col("edge.y1"),
        col("edge.y2"),
    )
    index = (
        cell_edges.repartition("cell")
        .groupBy("cell", *_RING_KEY)
        .agg(collect_list("edge").alias("edges"))
        .groupBy("cell")
        .agg(collect_list(struct(*_RING_KEY, "edges")).alias("rings"))
    )

    def classify_point(ring: Column) -> Column:
        side = geometry.classify_point_in_ring(
            col("longitude"), col("latitude"), ring["edges"]
        )
        return struct(
            *[ring[name].alias(name) for name in _RING_KEY], side.alias("side")
        )

    with_rings = Lookup.measured(index).join(grid.locate(points), ["cell"])
    return with_rings.select(
        *points.columns, transform("rings", classify_point).alias("sides")
    )


def _first_containing_shape(predicate: Callable[[Column], Column]) -> Column:
    """Return the lowest ``feed_pos`` of rings that contain the point and satisfy ``predicate``."""

    def position_if_containing(ring: Column) -> Column:
        return when(
            (ring["side"] == geometry.INSIDE) & predicate(ring), ring["feed_pos"]
        )

    return array_min(transform("sides", position_if_containing))


def _is_outer_ring(ring: Column) -> Column:
    return (ring["polygon"] == 0) & (ring["ring"] == 0)


def _with_containing_shape(points: DataFrame, outer_edges: DataFrame) -> DataFrame:
    feed_pos = _first_containing_shape(_is_outer_ring).alias("feed_pos")
    return _with_ring_sides(points, outer_edges).select(*points.columns, feed_pos)


def _with_labels(points: DataFrame, labels: DataFrame) -> DataFrame:
    label_cols = [name for name in labels.columns if name != "feed_pos"]
    return (
        Lookup.of(labels)
        .join(points, ["feed_pos"])
        .select(*points.columns, *label_cols)
    )


def build_zone_id_lookup(shapes: DataFrame) -> DataFrame:
    """Map each ``zone`` name to the ``first_feed_pos`` and ``zone_id`` of its first shape."""
    return (
        shapes.filter(isnotnull("zone"))
        .groupBy("zone")
        .agg(
            F.min("feed_pos").alias("first_feed_pos"),
            min_by(numeric_id(col("location_id")), "feed_pos").alias("zone_id"),
        )
    )


def assign_zone(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``feed_pos``, ``zone`` and ``zone_id`` based on ``longitude`` and ``latitude``.

    Only the outer ring of a shape's first polygon is used; holes and other polygons are ignored.
    Boundary points count as outside. If shapes overlap, the first in the feed takes precedence.
    The id is looked up by name, so zones that share a name all get the id of the first one.
    """
    labels = shapes.join(build_zone_id_lookup(shapes), "zone", "left")
    assigned_points = _with_containing_shape(
        points, _explode_edges(shapes, outer_only=True)
    )
    return _with_labels(assigned_points, labels.select("feed_pos", "zone", "zone_id"))


def assign_zone_by_full_geometry(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Add ``feed_pos`` and ``zone``, accounting for all of a shape's polygons and holes.

    Also adds ``outer_ring_feed_pos``, the match ``assign_zone`` would return, at no extra cost.
    """

    def is_exterior_without_hole_at_point(exterior: Column) -> Column:
        def is_hole_covering_point(hole: Column) -> Column:
            return (
                (hole["ring"] > 0)
                & (hole["side"] != geometry.OUTSIDE)
                & (hole["feed_pos"] == exterior["feed_pos"])
                & (hole["polygon"] == exterior["polygon"])
            )

        return (exterior["ring"] == 0) & ~exists("sides", is_hole_covering_point)

    assigned_points = _with_ring_sides(
        points, _explode_edges(shapes, outer_only=False)
    ).select(
        *points.columns,
        _first_containing_shape(is_exterior_without_hole_at_point).alias("feed_pos"),
        _first_containing_shape(_is_outer_ring).alias("outer_ring_feed_pos"),
    )
    return _with_labels(assigned_points, shapes.select("feed_pos", "zone"))


def find_nearest_zone_for_unmatched(
    points: DataFrame, shapes: DataFrame, key: str, reach: float = DEFAULT_MAX_DISTANCE
) -> DataFrame:
    """Find the nearest outer ring within ``reach`` degrees of each point that is not inside one.

    ``key`` is the column that identifies a point. Ties are broken by feed order. Points with no
    shape within ``reach`` are returned with nulls; points without finite coordinates are dropped.
    """
    x, y = col("longitude"), col("latitude")
    edges = _explode_edges(shapes, outer_only=True)
    valid_points = points.select(key, x, y).filter(is_finite(x) & is_finite(y))
    unmatched = (
        _with_containing_shape(valid_points, edges)
        .filter(isnull("feed_pos"))
        .drop("feed_pos")
    )

    grid = _Grid.fit(edges, reach=reach)
    candidate_edges = Lookup.measured(_find_nearest_edge_candidates(edges, grid, reach))
    distances = (
        candidate_edges.join(grid.locate(unmatched), ["cell"])
        .groupBy(key, "feed_pos")
        .agg(F.min(geometry.edge_distance(x, y, col("edge"))).alias("distance"))
    )
    distance = col("distance")
    min_distance = F.min(distance).over(Window.partitionBy(key))
    is_nearest = (distance <= reach) & (distance - min_distance <= DISTANCE_TOLERANCE)
    snapped_distance = when(distance < DISTANCE_TOLERANCE, 0.0).otherwise(distance)
    nearest = (
        distances.withColumn("feed_pos", when(is_nearest, col("feed_pos")))
        .groupBy(key)
        .agg(
            F.min("feed_pos").alias("feed_pos"),
            min_by(snapped_distance, "feed_pos").alias("distance_degrees"),
        )
    )
    labelled = _with_labels(nearest, shapes.select("feed_pos", "zone"))
    return labelled.select(key, "feed_pos", "zone", "distance_degrees")


def _find_nearest_edge_candidates(
    edges: DataFrame, grid: _Grid, reach: float
) -> DataFrame:
    """For each cell, find the edges that could be the nearest within ``reach`` of a point in it.

    Every point is within half a diagonal of its cell's centre. By the triangle inequality, an
    edge can be pruned if another edge is more than one diagonal closer to the centre.
    """
    padding = reach + DISTANCE_TOLERANCE
    cell_edges = grid.cover(
        edges.repartition(edges.sparkSession.sparkContext.defaultParallelism, "edge"),
        least("edge.x1", "edge.x2") - padding,
        greatest("edge.x1", "edge.x2") + padding,
        col("edge.y1") - padding,
        col("edge.y2") + padding,
    )
    cell_radius = math.hypot(grid.x.step, grid.y.step) / 2 + DISTANCE_TOLERANCE
    centre = grid.x.centre(col("column")), grid.y.centre(col("row"))
    # Unbounded cells on the grid's border have no centre, so their edges are never pruned.
    centre_distance = coalesce(geometry.edge_distance(*centre, col("edge")), lit(0.0))
    return (
        cell_edges.select(
            "cell", "feed_pos", "edge", centre_distance.alias("from_centre")
        )
        .filter(col("from_centre") <= reach + cell_radius)
        .withColumn("best", F.min("from_centre").over(Window.partitionBy("cell")))
        .filter(
            col("from_centre")
            <= least(col("best") + cell_radius, lit(reach)) + cell_radius
        )
        .select("cell", "feed_pos", "edge")
    )
