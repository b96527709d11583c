"""Conic and transverse Mercator coordinates back to degrees, by the text of a ``.prj`` file.

Counties often come in a state's own projection. The method, its parameters, the ellipsoid and the unit are
read from the file's text, so no table of coordinate systems is needed. Formulas: Snyder, "Map projections, a
working manual" (1987), for the conic ones; Krüger's series for transverse Mercator.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"\s*([-+0-9.eE]+)"
_METHOD = r'(?i)PROJECTION\s*\[\s*"([^"]+)"'
# Names of the methods in the files of different makers.
ALBERS = r"(?i)^albers(_conic_equal_area)?$"
LAMBERT = r"(?i)^lambert_conformal_conic(_[12]sp)?$"
TRANSVERSE = r"(?i)^(transverse_mercator|gauss_kruger)$"
# Datums within about a metre of WGS 84; older ones would need a shift of up to hundreds of metres.
_DATUM = r'(?i)DATUM\s*\[\s*"[^"]*(1983|NAD_?83|WGS_?(19)?84|ETRS)'
_DEGREES = r'(?i)UNIT\s*\[\s*"degree'
# Nearer than this to longitude 180 (in degrees), a vertex lies on both sides of the map.
_AT_180 = 1e-7


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def supported(prj: Column) -> Column:
    """Whether :func:`to_degrees` can read coordinates of this system; false for NULL."""
    method = F.regexp_extract(prj, _METHOD, 1)
    known = method.rlike(ALBERS) | method.rlike(LAMBERT) | method.rlike(TRANSVERSE)
    return F.coalesce(known & prj.rlike(_DATUM) & prj.rlike(_DEGREES), F.lit(False))


def _parameters(prj: Column) -> Column:
    """Ellipsoid, origin, parallels (in radians), false origin and unit (in metres) of a system."""
    def number(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract(prj, "(?i)" + pattern, group).try_cast("double")

    def parameter(names: str) -> Column:
        return number(rf'PARAMETER\s*\[\s*"(?:{names})"\s*,{_NUMBER}')
    spheroid = rf'SPHEROID\s*\[\s*"[^"]*"\s*,{_NUMBER}\s*,{_NUMBER}'
    flat = number(spheroid, 2)
    f = F.when(flat != 0, 1 / flat).otherwise(0.0)
    origin = F.coalesce(parameter("latitude_of_origin|latitude_of_center"), F.lit(0.0))
    first = F.coalesce(parameter("standard_parallel_1"), origin)
    zero = F.lit(0.0)
    return F.struct(
        (number(spheroid) * F.coalesce(parameter("scale_factor"), F.lit(1.0))).alias("a"),
        f.alias("f"), (f * (2 - f)).alias("e2"), F.sqrt(f * (2 - f)).alias("e"),
        F.radians(origin).alias("lat0"), F.radians(first).alias("lat1"),
        F.radians(F.coalesce(parameter("standard_parallel_2"), first)).alias("lat2"),
        (F.coalesce(parameter("central_meridian|longitude_of_center|longitude_of_origin"), zero)
         + F.coalesce(number(rf'PRIMEM\s*\[\s*"[^"]*"\s*,{_NUMBER}'), zero)).alias("lon0"),
        F.coalesce(parameter("false_easting"), zero).alias("x0"),
        F.coalesce(parameter("false_northing"), zero).alias("y0"),
        # The angular unit is the degree, so the other one is that of the coordinates.
        F.coalesce(number(rf'UNIT\s*\[\s*"(?!degree)[^"]*"\s*,{_NUMBER}'), F.lit(1.0)).alias("unit"))


def _powers(x: Column, *rows: tuple[float, ...]) -> Column:
    """Coefficients of a series, each a polynomial in ``x`` without a constant term."""
    def polynomial(row: tuple[float, ...]) -> Column:
        total = F.lit(0.0)
        for c in reversed(row):
            total = (total + c) * x
        return total
    return F.array(*[polynomial(row) for row in rows])


def _sines(angle: Column, coefficients: Column, terms: int) -> Column:
    """angle + c1 sin(2 angle) + c2 sin(4 angle) + ..."""
    return sum((coefficients[j] * F.sin(angle * (2.0 * j + 2)) for j in range(terms)), angle)


def _from_conformal(e2: Column) -> Column:
    """Series from conformal to geographic latitude."""
    return _powers(e2, (1 / 2, 5 / 24, 1 / 12, 13 / 360), (0, 7 / 48, 29 / 240, 811 / 11520), (0, 0, 7 / 120, 81 / 1120),
                   (0, 0, 0, 4279 / 161280))


def _narrowing(p: Column, lat: Column) -> Column:
    """Radius of a parallel, as a part of the equator's."""
    return F.cos(lat) / F.sqrt(1 - p["e2"] * F.sin(lat) ** 2)


def _albers(p: Column) -> Column:
    def area(lat: Column) -> Column:
        s = F.sin(lat)
        return F.when(p["e"] == 0, 2 * s).otherwise((1 - p["e2"]) * (
            s / (1 - p["e2"] * s * s) - F.log((1 - p["e"] * s) / (1 + p["e"] * s)) / (2 * p["e"])))
    m1, m2 = _narrowing(p, p["lat1"]), _narrowing(p, p["lat2"])
    q1 = area(p["lat1"])
    cone = F.when(F.abs(p["lat1"] - p["lat2"]) < 1e-10, F.sin(p["lat1"])).otherwise((m1 * m1 - m2 * m2) / (area(p["lat2"]) - q1))
    return bind(F.struct(cone.alias("n"), (m1 * m1 + cone * q1).alias("c")), lambda k: F.struct(
        k["n"].alias("n"), k["c"].alias("c"), area(F.lit(math.pi / 2)).alias("scale"),
        (p["a"] * F.sqrt(k["c"] - k["n"] * area(p["lat0"])) / k["n"]).alias("rho0"),
        _powers(p["e2"], (1 / 3, 31 / 180, 517 / 5040), (0, 23 / 360, 251 / 3780), (0, 0, 761 / 45360)).alias("series")))


def _albers_latitude(p: Column, k: Column, rho: Column) -> Column:
    sine = (k["c"] - (rho * k["n"] / p["a"]) ** 2) / k["n"] / k["scale"]
    return bind(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sine))), lambda b: _sines(b, k["series"], 3))


def _lambert(p: Column) -> Column:
    def spread(lat: Column) -> Column:
        s = p["e"] * F.sin(lat)
        return F.tan(math.pi / 4 - lat / 2) / ((1 - s) / (1 + s)) ** (p["e"] / 2)
    m1, t1 = _narrowing(p, p["lat1"]), spread(p["lat1"])
    cone = F.when(F.abs(p["lat1"] - p["lat2"]) < 1e-10, F.sin(p["lat1"])).otherwise(
        F.log(m1 / _narrowing(p, p["lat2"])) / F.log(t1 / spread(p["lat2"])))
    return bind(cone, lambda n: bind(p["a"] * m1 / (n * t1 ** n), lambda c: F.struct(
        n.alias("n"), c.alias("c"), (c * spread(p["lat0"]) ** n).alias("rho0"), _from_conformal(p["e2"]).alias("series"))))


def _lambert_latitude(p: Column, k: Column, rho: Column) -> Column:
    return bind(math.pi / 2 - 2 * F.atan((rho / k["c"]) ** (1 / k["n"])), lambda x: _sines(x, k["series"], 4))


def _conic(constants: Callable, latitude: Callable) -> Callable:
    """Inverse of a conic projection: a vertex's distance from the cone's tip gives its latitude."""
    def vertex(p: Column, k: Column, x: Column, y: Column) -> Column:
        side = F.signum(k["n"])
        across, down = side * x, side * (k["rho0"] - y)
        rho = side * F.sqrt(across * across + down * down)
        return F.array(p["lon0"] + F.degrees(F.atan2(across, down) / k["n"]), F.degrees(latitude(p, k, rho)))
    return constants, vertex


def _transverse(p: Column) -> Column:
    e2, lat = p["e2"], p["lat0"]
    n = p["f"] / (2 - p["f"])
    # Distance from the equator to the origin, as a part of the ellipsoid's semi-major axis.
    north = ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * lat
             - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * F.sin(2 * lat)
             + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * F.sin(4 * lat) - 35 * e2 ** 3 / 3072 * F.sin(6 * lat))
    return F.struct(
        (p["a"] / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)).alias("radius"), (p["a"] * north).alias("north"),
        _powers(n, (1 / 2, -2 / 3, 37 / 96, -1 / 360), (0, 1 / 48, 1 / 15, -437 / 1440), (0, 0, 17 / 480, -37 / 840),
                (0, 0, 0, 4397 / 161280)).alias("b"),
        _from_conformal(e2).alias("series"))


def _transverse_vertex(p: Column, k: Column, x: Column, y: Column) -> Column:
    def straight(v: Column) -> Column:
        xi, eta = v["xi"], v["eta"]
        turns = [2.0 * j + 2 for j in range(4)]
        return F.struct(
            (xi - sum(k["b"][j] * F.sin(xi * t) * F.cosh(eta * t) for j, t in enumerate(turns))).alias("xi"),
            (eta - sum(k["b"][j] * F.cos(xi * t) * F.sinh(eta * t) for j, t in enumerate(turns))).alias("eta"))
    flat = F.struct(((y + k["north"]) / k["radius"]).alias("xi"), (x / k["radius"]).alias("eta"))
    return bind(bind(flat, straight), lambda v: F.array(
        p["lon0"] + F.degrees(F.atan2(F.sinh(v["eta"]), F.cos(v["xi"]))),
        F.degrees(bind(F.asin(F.sin(v["xi"]) / F.cosh(v["eta"])), lambda c: _sines(c, k["series"], 4)))))


def _whole_ring(ring: Column) -> Column:
    """Longitudes from -180 to 180; a vertex at 180 goes to the side of its ring's other vertices."""
    wrapped = F.transform(ring, lambda v: F.array(
        F.when(F.abs(v[0]) <= 180 + _AT_180, v[0]).otherwise(F.pmod(v[0] + 180, F.lit(360.0)) - 180), v[1]))

    def settle(r: Column) -> Column:
        inner = F.get(F.filter(r, lambda v: F.abs(v[0]) < 180 - _AT_180), 0)
        return bind(F.signum(F.coalesce(inner[0], r[0][0])), lambda side: F.transform(r, lambda v: F.when(
            F.abs(v[0]) < 180 - _AT_180, v).otherwise(F.array(side * 180, v[1]))))
    return bind(wrapped, settle)


def to_degrees(coords: Column, prj: Column) -> Column:
    """Polygons in the projected system that ``prj`` describes, as longitude and latitude in degrees.

    Nesting, order and number of vertices stay. The result is only defined where :func:`supported` is true.
    """
    def inverse(constants: Callable, vertex: Callable) -> Column:
        def polygons(p: Column, k: Column) -> Column:
            return F.transform(coords, lambda part: F.transform(part, lambda ring: _whole_ring(F.transform(
                ring, lambda v: vertex(p, k, (v[0] - p["x0"]) * p["unit"], (v[1] - p["y0"]) * p["unit"])))))
        return bind(_parameters(prj), lambda p: bind(constants(p), lambda k: polygons(p, k)))
    method = F.regexp_extract(prj, _METHOD, 1)
    return (F.when(method.rlike(ALBERS), inverse(*_conic(_albers, _albers_latitude)))
            .when(method.rlike(LAMBERT), inverse(*_conic(_lambert, _lambert_latitude)))
            .when(method.rlike(TRANSVERSE), inverse(_transverse, _transverse_vertex)))
