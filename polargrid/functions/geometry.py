"""Regular latitude-longitude grids and the constants used to project gates onto them."""

from __future__ import annotations

import math
from dataclasses import dataclass

from polargrid.functions.sql import literal

# Metres per degree of latitude in the flat-earth and spherical approximations.
FLAT_METERS_PER_DEGREE = 111000.0
SPHERE_METERS_PER_DEGREE = 6371000.0 * math.pi / 180.0

# Fallback coordinates for stations without a valid location.
DEFAULT_LATITUDE = 40.0
DEFAULT_LONGITUDE = -96.0

BOUNDS_COLUMNS = ("lat_min", "lat_max", "lon_min", "lon_max")
GRID_COLUMNS = ("ny", "nx", *BOUNDS_COLUMNS)

# Grid spacing and the coordinates of cell (iy, ix). These expressions require the grid columns.
LAT_STEP = "((lat_max - lat_min) / (ny - 1))"
LON_STEP = "((lon_max - lon_min) / (nx - 1))"
CELL_LAT = f"(lat_min + iy * {LAT_STEP})"
CELL_LON = f"(lon_min + ix * {LON_STEP})"


@dataclass(frozen=True)
class Grid:
    """A grid of ``ny`` by ``nx`` evenly spaced points with inclusive bounds.

    Each field is either a number or, if it varies by row, a SQL expression.
    """

    ny: int | str = 100
    nx: int | str = 100
    lat_min: float | str = 39.0
    lat_max: float | str = 41.0
    lon_min: float | str = -97.0
    lon_max: float | str = -95.0

    def __post_init__(self):
        if any(not isinstance(size, str) and size < 2 for size in (self.ny, self.nx)):
            raise ValueError("a grid needs at least two points a side")
        for low, high in ((self.lat_min, self.lat_max), (self.lon_min, self.lon_max)):
            if (
                not isinstance(low, str)
                and not isinstance(high, str)
                and not -math.inf < low < high < math.inf
            ):
                raise ValueError(
                    "grid bounds must be finite, with each minimum below its maximum"
                )

    @classmethod
    def around_site(cls, half_width: float = 0.5, size: int = 80) -> Grid:
        """Return a square grid centred on each row's ``site_lat`` and ``site_lon``."""
        offset = literal(float(half_width))
        return cls(
            size,
            size,
            *(
                f"{centre} {sign} {offset}"
                for centre in ("site_lat", "site_lon")
                for sign in "-+"
            ),
        )

    @classmethod
    def continental(cls, size: int | str = 100) -> Grid:
        """Return a grid covering the contiguous United States."""
        return cls(size, size, 20.0, 50.0, -130.0, -60.0)

    def columns(self) -> list[str]:
        """Return the select expressions for the grid columns."""
        columns = []
        for name in GRID_COLUMNS:
            value = getattr(self, name)
            expression = value if isinstance(value, str) else literal(value)
            columns.append(
                f"CAST({expression} AS {'double' if name in BOUNDS_COLUMNS else 'int'}) AS {name}"
            )
        return columns


MODEL_GRID = Grid()
SITE_GRID = Grid.around_site()


def fractional_row_index(lat: str) -> str:
    """Convert a latitude to a fractional row index: an integer on a grid line, null if the grid has zero height."""
    return f"try_divide({lat} - lat_min, {LAT_STEP})"


def fractional_column_index(lon: str) -> str:
    """Convert a longitude to a fractional column index."""
    return f"try_divide({lon} - lon_min, {LON_STEP})"


def within_bounds(lat: str, lon: str) -> str:
    """Check whether a point is within the grid bounds, inclusive."""
    return f"({lat} >= lat_min AND {lat} <= lat_max AND {lon} >= lon_min AND {lon} <= lon_max)"


def bilinear_interpolate(
    south_west: str, south_east: str, north_west: str, north_east: str, dy: str, dx: str
) -> str:
    """Interpolate four cells at offsets ``dy`` (north) and ``dx`` (east), each in [0, 1]. Null if any cell is null."""
    south = f"((1 - {dx}) * {south_west} + {dx} * {south_east})"
    north = f"((1 - {dx}) * {north_west} + {dx} * {north_east})"
    return f"((1 - {dy}) * {south} + {dy} * {north})"
