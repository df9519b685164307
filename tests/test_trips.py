"""Charging stops on the way to every place, against a search over all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from plugscope import schemas
from plugscope.plans import spatial
from plugscope.sources.tables import read_table


def _angles(a, b):
    """Great-circle distances in radians between all of ``a`` and all of ``b``."""
    (la, lo), (lb, lp) = (np.radians(np.reshape(np.array(p, float), (-1, 2)).T) for p in (a, b))
    h = np.sin((la[:, None] - lb) / 2) ** 2 + np.cos(la)[:, None] * np.cos(lb) * np.sin((lo[:, None] - lp) / 2) ** 2
    return 2 * np.arcsin(np.minimum(1, np.sqrt(h)))


def _stops(start, stations, places, km):
    """Fewest stops to each place, -1 if it is out of reach."""
    reach = km / 6371.0
    stations = np.reshape(np.array(stations, float), (-1, 2))
    at, to = np.full(len(stations), -1), np.full(len(places), -1)
    last, stops = np.array([start]), 0
    while len(last):
        for points, settled in ((stations, at), (places, to)):
            settled[(settled < 0) & (_angles(points, last) <= reach).any(axis=1)] = stops
        last, stops = stations[at == stops], stops + 1
    return to.tolist()


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
@pytest.mark.parametrize("km", [150.0, 40.0])
def test_stops_to_german_places(spark, request, which, km):
    root = request.getfixturevalue(which)
    station, places = read_table(spark, root, "station"), read_table(spark, root, "places")
    got = {r.place_id: r.stops for r in spatial.charging_stops(station, places, range_km=km).collect()}
    points = [(r.latitude, r.longitude) for r in spatial.stored_station_points(station).collect()]
    german = places.where("cc = 'DE'").collect()
    want = _stops(spatial.TRIP_START, points, [(r.lat, r.lon) for r in german], km)
    assert got == {r.place_id: None if n < 0 else n for r, n in zip(german, want)}


def test_islands_and_the_date_line(spark):
    stations = [("a", 0.0, 179.5), ("a", 0.0, 179.5), ("b", 0.0, -179.6), ("c", 0.0, -178.7), ("alone", 0.0, 100.0)]
    station = spark.createDataFrame([(s, None, None, None, *p, None) for s, *p in stations], schemas.STATION_TABLE_DDL)
    where = [179.0, -179.9, -178.9, -178.0, 100.0]
    places = spark.createDataFrame([(i, 0.0, lon, f"p{i}", None, "DE") for i, lon in enumerate(where)], schemas.PLACES_DDL)
    got = spatial.charging_stops(station, places, (0.0, 178.6), 111.5).collect()
    assert {r.place_id: r.stops for r in got} == {0: 0, 1: 1, 2: 2, 3: 3, 4: None}
    none = spatial.charging_stops(station.where("false"), places, (0.0, 178.6), 111.5).collect()
    assert {r.place_id: r.stops for r in none} == {0: 0, 1: None, 2: None, 3: None, 4: None}
