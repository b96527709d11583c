"""Projected county coordinates: known points, odd parameters, longitude 180, and whole files."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faultline.functions.geometry import to_wgs84
from faultline.plans import boundaries as plan
from faultline.sources.warehouse import Warehouse
from tests.test_boundary_files import FILES, ROWS, dbf, shp, zipped

GEOGCS = ('GEOGCS["GCS_North_American_1983",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,298.257222101]],'
          'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]')


def prj(method, unit="1.0", geogcs=GEOGCS, **parameters):
    listed = "".join(f'PARAMETER["{k}",{v}],' for k, v in parameters.items())
    return f'PROJCS["made up",{geogcs},PROJECTION["{method}"],{listed}UNIT["Unit",{unit}]]'


ALBERS = dict(longitude_of_center=-96, standard_parallel_1=29.5, standard_parallel_2=45.5, latitude_of_center=23)
LAMBERT = dict(Central_Meridian=-96.0, Standard_Parallel_1=33.0, Standard_Parallel_2=45.0, Latitude_Of_Origin=39.0)
UTM = dict(False_Easting=500000.0, Central_Meridian=-99.0, Scale_Factor=0.9996)
CLARKE = GEOGCS.replace("6378137.0,298.257222101", "6378206.4,294.9786982")
SPHERE = GEOGCS.replace("6378137.0,298.257222101", "1.0,0.0")
# (system, x, y, longitude, latitude); those on Clarke's ellipsoid and on a sphere are worked examples of Snyder's manual.
POINTS = [
    (prj("Albers", **ALBERS), -380742.69, 888480.45, -100.0, 31.0),
    (prj("Albers_Conic_Equal_Area", **ALBERS, false_easting=1e6, false_northing=-5e5), 619257.31, 388480.45, -100.0, 31.0),
    (prj("Lambert_Conformal_Conic", "0.3048006096012192", **LAMBERT), -1258101.23, -2877701.40, -100.0, 31.0),
    (prj("Transverse_Mercator", **UTM), 404531.65, 3430031.05, -100.0, 31.0),
    (prj("Albers", geogcs=CLARKE, **ALBERS), 1885472.7, 1535925.0, -75.0, 35.0),
    (prj("Lambert_Conformal_Conic_2SP", geogcs=CLARKE, **{**LAMBERT, "Latitude_Of_Origin": 23.0}), 1894410.9, 1564649.5, -75.0, 35.0),
    (prj("Transverse_Mercator", geogcs=CLARKE, Central_Meridian=-75, Scale_Factor=0.9996), 127106.5, 4484124.4, -73.5, 40.5),
    (prj("Albers", geogcs=SPHERE, **ALBERS), 0.2952720, 0.2416774, -75.0, 35.0),
    (prj("Lambert_Conformal_Conic", geogcs=SPHERE, **{**LAMBERT, "Latitude_Of_Origin": 23.0}), 0.2966785, 0.2462112, -75.0, 35.0),
]


def degrees(spark, rows):
    df = spark.createDataFrame(rows, "id int, crs string, coordinates array<array<array<array<double>>>>")
    return {r.id: r.c for r in df.select("id", to_wgs84(F.col("coordinates"), F.col("crs")).alias("c")).collect()}


def test_known_points(spark):
    got = degrees(spark, [(i, crs, [[[[x, y]]]]) for i, (crs, x, y, _, _) in enumerate(POINTS)] + [(99, POINTS[0][0], None)])
    assert got.pop(99) is None
    for i, (crs, _, _, lon, lat) in enumerate(POINTS):
        allowed = 1e-5 if "1.0,0.0]" in crs else 2e-6
        assert got[i][0][0][0] == pytest.approx([lon, lat], abs=allowed), crs


def test_rings_at_longitude_180_stay_whole(spark):
    """On the equator of a sphere of radius 1; the first two rings touch 180, the third crosses it."""
    west, east = (prj("Transverse_Mercator", geogcs=SPHERE, Central_Meridian=c) for c in (177.0, -177.0))
    x = math.atanh(math.sin(math.radians(3)))
    got = degrees(spark, [(1, west, [[[[0.0, 0.0], [x, 0.0]]]]), (2, east, [[[[-x, 0.0], [0.0, 0.0]]]]),
                          (3, west, [[[[2 * x, 0.0], [1.9 * x, 0.1]]]])])
    assert got[1][0][0][1][0] == pytest.approx(180.0, abs=1e-5) and got[1][0][0][0][0] == pytest.approx(177.0)
    assert got[2][0][0][0][0] == pytest.approx(-180.0, abs=1e-5) and got[2][0][0][1][0] == pytest.approx(-177.0)
    assert all(-178 < v[0] < -176 for v in got[3][0][0])


@pytest.mark.parametrize("crs", [prj("Polyconic"), prj("Albers", geogcs=GEOGCS.replace("1983", "1927"), **ALBERS), "EPSG:9999"])
def test_other_systems_fail_by_name(spark, crs):
    with pytest.raises(Exception, match="unsupported coordinate system.*(Polyconic|1927|9999)"):
        degrees(spark, [(1, crs, [[[[0.0, 0.0]]]])])


def test_projected_files_load(spark, scratch_dir):
    """A county of 10 km by 10 km in metres, one delivery in a known projection and one in another."""
    box = [[[404531.65, 3430031.05], [404531.65, 3440031.05], [414531.65, 3440031.05], [414531.65, 3430031.05], [404531.65, 3430031.05]]]
    made = {name: zipped(SHP=shp([box]), DBF=dbf(ROWS[:1]), PRJ=text)
            for name, text in (("utm.zip", prj("Transverse_Mercator", **UTM)), ("other.zip", prj("Polyconic")))}
    wh = Warehouse(spark, scratch_dir)
    loaded = plan.load_boundary_files(wh, spark.createDataFrame(list(made.items()), FILES)).collect()
    assert [(r.path, r.county_fips) for r in loaded] == [("utm.zip", "01001")]
    assert loaded[0].geom[0][0][0] == pytest.approx([-100.0, 31.0], abs=1e-6)
    assert [(r.path, "Polyconic" in r.reason) for r in plan.read_failures(wh).collect()] == [("other.zip", True)]
