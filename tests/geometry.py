"""Reference geometry functions for tests. Planar points are complex numbers, in metres."""

import math


def is_valid(lat, lon) -> bool:
    return (
        None not in (lat, lon)
        and abs(lat) <= 90
        and abs(lon) <= 180
        and (lat, lon) != (0, 0)
    )


def project_to_plane(lon: float, lat: float, reference_lat: float) -> complex:
    return 111195 * complex(lon * math.cos(math.radians(reference_lat)), lat)


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))
