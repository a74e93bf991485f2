"""Erasure of opted-out people on invented rows, and that a second run finds nothing left to erase."""

from starloom.plans.erasure import TABLES, erase_people
from starloom.sources.tables import Layer

# Made-up people: A is listed, B shares a device with A, and one record has a listed hash but no id.
ROWS = {
    "consumers": ("agrid20 string, sha256_email string", [("A", "x"), ("A", "other"), ("B", "b"), (None, "x"), (None, None)]),
    "web_activity": ("activity_id long, agrid20 string, device_id string", [(1, "A", "own"), (2, "A", "shared"), (3, "B", "shared"), (4, None, None), (5, "A", None)]),
    "geo_location": ("geo_id long, activity_id long", [(1, 1), (2, 1), (3, 3)]),
    "visit_arrivals": ("activity_id long", [(2,), (4,)]),
    "devices": ("device_id string, device_type string", [("own", "WEB"), ("own", None), ("shared", None), ("unused", None)]),
    **{t: ("agrid20 string, code int", [("A", 1), ("B", 1), ("B", 1), (None, 2)]) for t in ("addresses", "demographics", "properties", "interests")},
}
ERASED = {"consumers": 3, "web_activity": 3, "geo_location": 2, "visit_arrivals": 1, "devices": 2,
          "addresses": 1, "demographics": 1, "properties": 1, "interests": 1}


def test_erases_what_hangs_on_listed_people_once(spark, tmp_path):
    layers = [Layer(f"{tmp_path}/{k}") for k in range(3)]
    for name in TABLES:
        schema, rows = ROWS[name]
        layers[0].write(spark.createDataFrame(rows, schema), name=name)
    listed = spark.createDataFrame([("x",), ("nobody",), (None,)], "sha256_email string")
    first, second = (
        {r.table_name: (r.rows_before, r.rows_erased) for r in erase_people(spark, a, listed, b).collect()} for a, b in zip(layers, layers[1:])
    )
    assert first == {name: (len(ROWS[name][1]), n) for name, n in ERASED.items()}
    assert second == {name: (len(ROWS[name][1]) - n, 0) for name, n in ERASED.items()}
    assert {tuple(r) for r in layers[2].read(spark, "consumers").collect()} == {("B", "b"), (None, None)}
    assert {r.device_id for r in layers[2].read(spark, "devices").collect()} == {"shared", "unused"}
