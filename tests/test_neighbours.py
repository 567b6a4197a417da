"""The nearest-station search against brute force, on made-up places around the date line, the poles and elsewhere."""

from __future__ import annotations

import math
import random

from gustline.operators.neighbours import nearest_stations


def _km(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    chord = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, chord)))


def test_nearest_stations_match_brute_force(spark):
    rng = random.Random(3)
    centres = [(0.0, 180.0), (52.0, -179.5), (89.5, 10.0), (-90.0, 0.0), (40.0, -100.0)]
    places = {f"S{i:03d}": (max(-90.0, min(90.0, lat + rng.uniform(-3, 3))), (lon + rng.uniform(-3, 3) + 180) % 360 - 180)
              for i, (lat, lon) in enumerate(centres * 30)}
    places |= {"T1": (40.0, -100.0), "T2": (40.0, -100.0), "T3": (40.0, -100.0), "alone": (-40.0, 20.0), "pair_a": (10.0, 50.0), "pair_b": (10.0, 52.5)}
    table = spark.createDataFrame([(i, *p) for i, p in places.items()], "station_id string, latitude double, longitude double")
    found = {}
    for r in sorted(nearest_stations(table, 5, 300.0).collect(), key=lambda r: (r.km, r.neighbour_id)):
        found.setdefault(r.station_id, []).append(r.neighbour_id)
    for station, place in places.items():
        near = sorted((_km(place, p), i) for i, p in places.items() if i != station)
        assert found.get(station, []) == [i for km, i in near if km <= 300][:5]
    assert "alone" not in found and found["pair_a"] == ["pair_b"]
