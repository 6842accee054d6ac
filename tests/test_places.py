import math
import random

from cartograph.operators.places import EARTH_RADIUS, nearest_places


def metres(a, b):
    lat1, lng1, lat2, lng2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def test_nearest_places_across_meridian_and_poles(spark):
    """Made-up points within some hundred metres of each other: in a town, at the 180th meridian, and at a pole."""
    rng = random.Random(4)

    def point():
        lat, lng = rng.choice([(45.0, 7.0), (-17.0, 180.0), (89.9995, 0.0), (0.0, 0.0)])
        around = 180 if lat > 89 else 0.002
        lng += rng.uniform(-around, around)
        return min(lat + rng.uniform(-0.002, 0.002), 90.0), lng - 360 if lng > 180 else lng

    places = [(f"p{i % 150}", *point()) for i in range(200)]
    places += [("b", *places[0][1:]), ("a", *places[0][1:]), ("null", None, None)]
    rows = [(i, *point()) for i in range(200)] + [(500, *places[0][1:]), (501, None, 3.0)]
    expected = {}
    for i, lat, lng in rows:
        near = {}
        for name, *at in places:
            if None not in (lat, lng, *at) and metres((lat, lng), at) <= 60:
                near[name] = min(near.get(name, 99), metres((lat, lng), at))
        if near:
            expected[i] = (min(near, key=lambda n: (round(near[n], 6), n)), round(min(near.values()), 5), len(near))
    found = nearest_places(spark.createDataFrame(rows, "id long, lat double, lng double"), spark.createDataFrame(places, "name string, lat double, lng double"), 60)
    assert {r.id: (r.name, round(r.metres, 5), r.near) for r in found.collect()} == expected
    assert expected[500][0] == "a" and len(expected) > 60
