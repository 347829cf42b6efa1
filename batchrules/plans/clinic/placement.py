"""Community-service places for the roster's doctors when every destination has limited room.

Doctors are served in turn: each gets the destination the rule names while it
has room, otherwise the first one in order that has.  Between two moments at
which a destination fills up, everyone who asks for the same destination gets
the same place.  So it is enough to find these moments, at most one for each
destination; each is a running count over the doctors, spread over all tasks.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchrules.functions.rules import CESFAM, HOSPITALS, SAPU
from batchrules.operators.relational import assign_ordered_ids, running_aggregates
from batchrules.plans import PROCESS_DATE
from batchrules.plans.clinic.roster import community_service_roster
from batchrules.sources.tables import tables

DESTINATIONS = (SAPU, HOSPITALS, CESFAM)


def _place(wanted: str, free: Mapping[str, int]) -> Column:
    """The wanted destination if it has room, else the first that has, else NULL."""
    left = [d for d, n in free.items() if n > 0]
    return F.when(F.col(wanted).isin(left), F.col(wanted)).otherwise(F.lit(left[0] if left else None).cast("string"))


def place_in_turn(rows: DataFrame, turn: str, wanted: str, places: Mapping[str, int], name: str) -> DataFrame:
    """``rows`` with the place each gets in the column ``name``, NULL once all places are taken.

    ``turn`` numbers the rows without gaps from 1; ``places`` gives every
    destination's room, in the order in which free places are offered.  A NULL
    or unknown wish takes the first free place.
    """
    free, done = dict(places), 0
    placed = F.lit(None).cast("string")
    while any(n > 0 for n in free.values()):
        rest = rows.where(F.col(turn) > done).select(turn, _place(wanted, free).alias("_place"))
        counted = running_aggregates(rest, "_place", [turn], _taken=(F.sum, F.lit(1)))
        room = F.create_map(*[F.lit(x) for pair in free.items() for x in pair])
        full = counted.where(F.col("_taken") == room[F.col("_place")]).agg(F.min(turn)).first()[0]
        here = F.col(turn) > done
        placed = F.when(here, _place(wanted, free)).otherwise(placed)
        if full is None:
            break
        taken = dict(rest.where(F.col(turn) <= full).groupBy("_place").count().collect())  # one row per destination
        free = {d: n - taken.get(d, 0) for d, n in free.items()}
        done = full
    else:
        placed = F.when(F.col(turn) <= done, placed)
    return rows.withColumn(name, placed)


def community_service_placement(roster: DataFrame, places: Mapping[str, int] | None = None) -> DataFrame:
    """A place for every doctor of ``roster`` with a destination, those with the fewest visits first.

    Without ``places`` each destination has room for a third of the doctors, rounded up.
    """
    run = F.regexp_replace(F.substring_index("run_medico", "-", 1), "[^0-9]", "").cast("long")
    listed = roster.where("destinacion is not null").select(
        "run_medico", run.alias("_run"), F.col("total_aten_medicas").cast("long"), F.col("destinacion").alias("destinacion_regla"))
    doctors = assign_ordered_ids(listed, ["total_aten_medicas", "_run"], "turno")
    if places is None:
        places = dict.fromkeys(DESTINATIONS, -(-doctors.count() // len(DESTINATIONS)))
    return place_in_turn(doctors, "turno", "destinacion_regla", places, "destinacion") \
        .select("turno", "run_medico", "total_aten_medicas", "destinacion_regla", "destinacion")


def community_service_placement_query(spark: SparkSession, path: str, as_of: _dt.date = PROCESS_DATE) -> DataFrame:
    t = tables(spark, path)
    return community_service_placement(community_service_roster(t.medico, t.code_table("unidad"), t.atencion, as_of))
