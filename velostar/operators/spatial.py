"""Grid joins on the sphere without all-pairs comparisons.

Points become unit vectors scaled to the Earth's radius; space is cut into
cubes of a chosen side.  Two points whose straight-line (chord) distance is
at most the side lie in the same or adjacent cubes (3 x 3 x 3), so a join on
cube keys finds every such pair.  Great-circle and chord distances order
pairs alike: chord = 2 R sin(d / 2R).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.geo import EARTH_RADIUS_M

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord_of(distance_m: float) -> float:
    """Straight-line distance through the sphere between points ``distance_m`` apart on it."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m, math.pi * EARTH_RADIUS_M) / (2 * EARTH_RADIUS_M))


def with_xyz(df: DataFrame, lat: str, lon: str) -> DataFrame:
    """Add ``_x, _y, _z``: the point on a sphere of the Earth's radius, in metres."""
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    r = F.lit(EARTH_RADIUS_M)
    return (
        df.withColumn("_x", r * F.cos(phi) * F.cos(lam))
        .withColumn("_y", r * F.cos(phi) * F.sin(lam))
        .withColumn("_z", r * F.sin(phi))
    )


def cube_key(side: float, prefix: str = "_c") -> list[Column]:
    """The cube (three integers) holding each ``_x, _y, _z`` point."""
    return [F.floor(F.col(f"_{a}") / F.lit(side)).cast("long").alias(f"{prefix}{a}") for a in "xyz"]


def neighbour_keys(side: float, prefix: str = "_n") -> Column:
    """The 27 cubes around each point's cube, as an array to explode."""
    base = [F.floor(F.col(f"_{a}") / F.lit(side)).cast("long") for a in "xyz"]
    return F.array(
        *[
            F.struct(
                (base[0] + dx).alias(f"{prefix}x"), (base[1] + dy).alias(f"{prefix}y"), (base[2] + dz).alias(f"{prefix}z")
            )
            for dx, dy, dz in _OFFSETS
        ]
    )


def cubes_within(radius: float) -> Column:
    """Hashes of the cubes of side ``2 * radius`` that may hold places within ``radius`` of each point, as an array to explode.

    They are those of ``xxhash64(*cube_key(2 * radius))``.
    """
    def cube(axis: str, step: int) -> Column:
        return F.floor((F.col(f"_{axis}") + F.lit(step * radius)) / F.lit(2 * radius)).cast("long")

    corners = itertools.product((-1, 1), repeat=3)
    return F.array_distinct(F.array(*[F.xxhash64(*[cube(a, step) for a, step in zip("xyz", c, strict=True)]) for c in corners]))
