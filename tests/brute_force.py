"""Brute-force reference implementations of logic SQL can't express, using different algorithms from the library."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from polargrid.functions.readings import NO_ECHO


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def is_valid(value: float | None) -> bool:
    return is_finite(value) and value != NO_ECHO


def deduplicate_rays(rays: list[dict]) -> list[dict]:
    return [
        ray
        for _, ray in sorted(
            {(ray["sweep_id"], ray["ray_idx"]): ray for ray in rays}.items()
        )
    ]


def get_site_location(tables: dict, station: str) -> tuple[float, float]:
    site = next(
        (site for site in tables["radar_sites"] if site["station"] == station), {}
    )
    lat = site.get("latitude")
    lon = site.get("longitude")
    return lat if is_finite(lat) else 40.0, lon if is_finite(lon) else -96.0


def collect_source_gates(
    tables: dict, moments, metres_per_degree: float, is_usable
) -> dict[tuple, list[tuple]]:
    """Return (lon, lat, reading) for usable, geolocated gates by sweep, station and moment, in ray and gate order."""
    ranges = {sweep["sweep_id"]: sweep["range_m"] for sweep in tables["radar_sweeps"]}
    gates_by_key = defaultdict(list)
    for ray in deduplicate_rays(tables["radar_rays"]):
        if not is_finite(ray["azimuth"]):
            continue
        lat0, lon0 = get_site_location(tables, ray["station"])
        angle = math.radians(ray["azimuth"])
        for moment in moments:
            for range_m, reading in zip(
                ranges.get(ray["sweep_id"]) or [], ray.get(moment) or []
            ):
                if is_finite(range_m) and is_usable(reading):
                    lat = lat0 + range_m * math.cos(angle) / metres_per_degree
                    lon = lon0 + range_m * math.sin(angle) / (
                        metres_per_degree * math.cos(math.radians(lat0))
                    )
                    gates_by_key[ray["sweep_id"], ray["station"], moment].append(
                        (lon, lat, reading)
                    )
    return gates_by_key


def delaunay_triangles(points: np.ndarray) -> list[tuple[int, int, int]]:
    """Triangulate by gift wrapping, joining each edge to the point on its left where it subtends the largest angle."""
    closest = 1 + int(np.hypot(*(points[1:] - points[0]).T).argmin())
    open_edges = [(0, closest), (closest, 0)]
    visited_edges = set()
    triangles = []
    while open_edges:
        a, b = edge = open_edges.pop()
        if edge in visited_edges:
            continue
        to_a = points[a] - points
        to_b = points[b] - points
        area = to_a[:, 0] * to_b[:, 1] - to_a[:, 1] * to_b[:, 0]
        left_indices = np.flatnonzero(area > 1e-12)
        if len(left_indices):
            c = int(
                left_indices[
                    ((to_a * to_b).sum(1)[left_indices] / area[left_indices]).argmin()
                ]
            )
            triangles.append((a, b, c))
            visited_edges |= {(a, b), (b, c), (c, a)}
            open_edges += [(c, b), (a, c)]
    return triangles


def interpolate(
    gates: list[tuple], lats: np.ndarray, lons: np.ndarray
) -> dict[tuple[int, int], float]:
    """Linearly interpolate every cell covered by a triangle, keeping only the first gate at each location."""
    reading_by_point = {}
    for lon, lat, reading in gates:
        reading_by_point.setdefault((lon, lat), reading)
    points = np.array(list(reading_by_point))
    values = np.array(list(reading_by_point.values()))
    cells = {}
    for triangle in delaunay_triangles(points) if len(points) > 2 else []:
        vertices = points[list(triangle)]
        bbox_min = vertices.min(0) - 1e-12
        bbox_max = vertices.max(0) + 1e-12
        for iy in range(*np.searchsorted(lats, [bbox_min[1], bbox_max[1]])):
            for ix in range(*np.searchsorted(lons, [bbox_min[0], bbox_max[0]])):
                weights = np.linalg.solve(
                    [*(vertices - [lons[ix], lats[iy]]).T, [1, 1, 1]], [0, 0, 1]
                )
                if weights.min() >= -1e-10:
                    cells[iy, ix] = weights @ values[list(triangle)]
    return cells


def fill_holes(
    cells: dict[tuple[int, int], float], ny: int, nx: int
) -> dict[tuple[int, int], tuple[int, float]]:
    """Iteratively fill holes with the mean of at least five neighbours; return (iteration, value) per filled cell."""
    cells, filled = dict(cells), {}
    for iteration in range(1, ny * nx):
        neighbour_values = defaultdict(list)
        for (iy, ix), value in cells.items():
            for neighbour in (
                (iy + dy, ix + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            ):
                if (
                    neighbour not in cells
                    and 0 <= neighbour[0] < ny
                    and 0 <= neighbour[1] < nx
                ):
                    neighbour_values[neighbour].append(value)
        new_cells = {
            cell: sum(values) / len(values)
            for cell, values in neighbour_values.items()
            if len(values) >= 5
        }
        if not new_cells:
            break
        cells |= new_cells
        filled |= {cell: (iteration, value) for cell, value in new_cells.items()}
    return filled
