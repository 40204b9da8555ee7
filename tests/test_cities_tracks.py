"""City names, states, footprints and tracks against brute force, on places made up here."""

import json
import random
from collections import Counter

from placeflow.plans import cities
from placeflow.plans.ingest import Inputs
from placeflow.plans.tracking import track_places


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspelt_names_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["411", "412"]), "".join(rng.choices("abé😀", k=rng.randint(1, 4)))) for _ in range(400)]
    counts, expected = Counter(rows), set()
    for (district, city), n in counts.items():
        better = [(-m, other) for (d, other), m in counts.items() if d == district and m > n and one_edit(city, other)]
        if better:
            expected.add((district, city, min(better)[1], n))
    found = cities.reconcile_names(spark.createDataFrame(rows, "district string, city string")).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_cities_come_in_one_form(spark):
    rows = [("a", "1", " Pune\t City", " 4110"), ("a", "2", "Café", "411"), ("a", "3", " ", "411"), ("a", "4", "x", "41"), ("a", "5", None, None)]
    places = spark.createDataFrame([(*r, i, 0) for i, r in enumerate(rows)], "source string, ref string, city string, postcode string, response_id long, ord long")
    assert {(r.district, r.city) for r in cities.district_cities(places).collect()} == {("411", "pune city"), ("411", "café")}
