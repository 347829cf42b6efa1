"""Points booked batch by batch, and places given in turn."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from batchrules.plans.bank.adjustments import book_changes, bookings, points_changes
from batchrules.plans.clinic.placement import DESTINATIONS, community_service_placement, place_in_turn
from batchrules.plans.clinic.roster import community_service_roster_query

CHANGES = "nro_cliente long, monto_anterior decimal(20,0), monto_nuevo decimal(20,0)"


def test_batches_are_booked_once(spark, scratch_dir):
    clients = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "nro_cliente long, cod_tipo_cliente int")
    types = spark.createDataFrame([(1, "Otros"), (2, "Trabajadores independientes")],
                                  "cod_tipo_cliente int, nombre_tipo_cliente string")

    def book(batch, *rows):
        changes = [(c, *(None if x is None else Decimal(x) for x in amounts)) for c, *amounts in rows]
        return book_changes(spark.createDataFrame(changes, CHANGES), clients, types, scratch_dir, batch)

    assert book(1, (1, None, 250_000), (2, None, 900_000), (2, None, 200_000), (3, None, 10**6), (8, None, 10**6))
    assert not book(1, (1, None, 250_000))
    # A correction that changes no points, a cancellation, and a customer without changes.
    assert book(2, (1, 250_000, 299_999), (2, 900_000, None))
    assert book(3, (1, 299_999, None), (2, None, None))
    assert book(4)
    got = sorted(map(tuple, points_changes(spark, scratch_dir).collect()))
    assert got == [(1, 1, 0, 2400), (1, 2, 0, 11 * 1500), (2, 2, 11 * 1500, 2 * 1300), (3, 1, 2400, 0)]
    assert {(r.nro_cliente, r.total) for r in bookings(spark, scratch_dir).where('lote = 3').collect()} == {(1, 0), (2, 200_000)}


def in_turn(wishes, places):
    free, out = dict(places), []
    for wish in wishes:
        place = wish if free.get(wish, 0) else next((d for d, n in free.items() if n), None)
        if place:
            free[place] -= 1
        out.append(place)
    return out


@pytest.mark.parametrize("seed", range(3))
def test_places_in_turn(spark, seed):
    rng = random.Random(seed)
    wishes = [rng.choice(["a", "b", "b", "b", "c", None, "z"]) for _ in range(60)]
    places = {"a": rng.randrange(30), "b": rng.randrange(30), "c": 20, "d": 0}
    df = spark.createDataFrame([(i + 1, w) for i, w in enumerate(wishes)], "turn long, wish string").repartition(4)
    got = dict(place_in_turn(df, "turn", "wish", places, "place").select("turn", "place").collect())
    assert [got[i + 1] for i in range(60)] == in_turn(wishes, places)


def test_no_destination_is_overrun(spark, sf001):
    roster = community_service_roster_query(spark, sf001)
    rows = [r for r in roster.collect() if r.destinacion]
    rows.sort(key=lambda r: (r.total_aten_medicas, r.run_medico.strip()))
    places = dict.fromkeys(DESTINATIONS, -(-len(rows) // 3))
    want = in_turn([r.destinacion for r in rows], places)
    got = sorted(map(tuple, community_service_placement(roster).collect()))
    assert got == [(i + 1, r.run_medico, r.total_aten_medicas, r.destinacion, p)
                   for i, (r, p) in enumerate(zip(rows, want, strict=True))]
    assert community_service_placement(roster.limit(0)).count() == 0
