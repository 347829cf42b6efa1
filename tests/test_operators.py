"""Column transforms and table operators, including the semantic traps they guard."""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchrules.functions import columns as C
from batchrules.functions import rules as R
from batchrules.operators import relational as O
from batchrules.operators.audit import audit_report
from batchrules.sources import sinks


def one(spark, ddl: str, *rows):
    return spark.createDataFrame(list(rows), ddl)


def test_concat_keeps_spaces_around_null(spark):
    df = one(spark, "a string, b string, c string", ("Luis", None, "Rojas"), (None, None, None))
    got = [r[0] for r in df.select(R.full_name("a", "b", "c")).collect()]
    assert got == ["Luis  Rojas", "  "]
    assert [r[0] for r in df.select(C.concat_text("a", "b")).collect()] == ["Luis", ""]


def test_slices_out_of_range_are_null_or_empty(spark):
    df = one(spark, "s string", ("Li",), ("Soto",), ("",))
    sliced = [r[0] for r in df.select(C.slice_text("s", -3, 1)).collect()]
    assert sliced == [None, "o", None]
    chars = [r[0] for r in df.select(C.char_at("s", -3)).collect()]
    assert chars == ["", "o", ""]
    assert [r[0] for r in df.select(C.last_chars("s", 3)).collect()] == ["Li", "oto", ""]
    assert [r[0] for r in df.select(C.text_length("s")).collect()] == [2, 4, 0]


def test_number_masks(spark):
    df = one(spark, "n bigint, dv string", (12345678, "5"), (7654321, "K"), (1234, "0"))
    spaced = [r[0] for r in df.select(C.format_run_spaced("n", "dv")).collect()]
    zeroed = [r[0] for r in df.select(C.format_run_zeroed("n", "dv")).collect()]
    assert spaced == ["  12.345.678-5", "   7.654.321-K", "       1.234-0"]
    assert zeroed == [" 12.345.678-5", " 07.654.321-K", " 00.001.234-0"]
    last = [r[0] for r in one(spark, "n bigint", (849999,), (5,)).select(
        C.last_digits_padded("n")).collect()]
    assert last == ["999", "005"]
    wide = one(spark, "n bigint, dv string", (123456789, "1"), (1234567890123, "2"))
    assert [tuple(r) for r in wide.select(C.format_run_zeroed("n", "dv"),
                                          C.format_run_spaced("n", "dv")).collect()] == [
        (" 123.456.789-1", " 123.456.789-1"),
        (" 1.234.567.890.123-2", "1.234.567.890.123-2")]


def _calendar_step(d: dt.date, i: int) -> dt.date:
    """Month steps computed with the calendar, one at a time."""
    for _ in range(i):
        last = calendar.monthrange(d.year, d.month)[1]
        y, m = (d.year + (d.month == 12), d.month % 12 + 1)
        target_last = calendar.monthrange(y, m)[1]
        d = dt.date(y, m, target_last if d.day == last else min(d.day, target_last))
    return d


def test_month_steps_keep_month_ends(spark):
    starts = [dt.date(2023, 1, 1) + dt.timedelta(days=k) for k in range(0, 1200, 7)]
    starts += [dt.date(2026, 1, 30), dt.date(2026, 1, 28), dt.date(2024, 2, 29)]
    rows = [(d, i) for d in starts for i in range(0, 10)]
    df = one(spark, "d date, i int", *rows).select("d", "i", C.step_months("d", "i").alias("s"))
    for r in df.collect():
        assert r["s"] == _calendar_step(r["d"], r["i"]), (r["d"], r["i"])
    got = {(r["d"], r["i"]): r["s"] for r in df.collect()}
    assert got[(dt.date(2026, 1, 30), 1)] == dt.date(2026, 2, 28)
    assert got[(dt.date(2026, 1, 30), 2)] == dt.date(2026, 3, 31)


def test_days_are_fractional_and_exact(spark):
    df = one(spark, "a timestamp_ntz, b timestamp_ntz",
             (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2, 12)),
             (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 1)))
    days = [r[0] for r in df.select(C.days_between("b", "a")).collect()]
    assert days[0] == Decimal("1.5")
    rounded = [r[0] for r in df.select(R.days_late_rounded(C.micros_between("a", "b"))).collect()]
    assert rounded == [Decimal("1.50000"), Decimal("0.00001")]


def test_exact_half_up_rounding(spark):
    # 100100 * 1.005 is exactly 100600.5 and must be stored as 100601
    df = one(spark, "v decimal(10,0), f decimal(5,3)", (Decimal(100100), Decimal("1.005")))
    assert df.select(F.round(F.col("v") * F.col("f"), 0).cast("decimal(10,0)")).first()[0] == \
        Decimal(100601)
    df2 = one(spark, "n long", (5,), (15,), (25,))
    assert [r[0] for r in df2.select(C.ratio_half_up("n", 10, 0)).collect()] == \
        [Decimal(1), Decimal(2), Decimal(3)]


def test_truncation_and_remainder_toward_zero(spark):
    df = one(spark, "x long", (-7,), (7,))
    assert [r[0] for r in df.select(C.whole_units("x", 2)).collect()] == [-3, 3]
    assert [r[0] for r in df.select(C.remainder("x", 2)).collect()] == [-1, 1]
    money = one(spark, "t decimal(20,0)", (Decimal(299_999),), (Decimal(300_000),))
    assert [r[0] for r in money.select(C.floor_units("t", 100_000)).collect()] == [2, 3]
    assert money.select(C.exact_amount(F.col("t") / 3, 12, 2)).first()[0] == Decimal("99999.67")


def test_points_award_bands(spark):
    kinds = [(R.INDEPENDENT_WORKERS, 999_999, 11_700), (R.INDEPENDENT_WORKERS, 1_000_000, 15_000),
             (R.INDEPENDENT_WORKERS, 3_000_000, 45_000), (R.INDEPENDENT_WORKERS, 3_000_001, 52_500),
             ("Otro", 3_000_001, 36_000), (None, 250_000, 2_400),
             ("trabajadores independientes", 250_000, 2_400)]
    df = one(spark, "k string, t decimal(20,0), want long",
             *[(k, Decimal(t), w) for k, t, w in kinds])
    for r in df.select("want", R.points_award("k", "t").alias("got")).collect():
        assert r["got"] == r["want"]


def test_extend_schedule_none_for_non_positive(spark):
    df = one(spark, "k int, n int, no int, due date",
             (1, 2, 5, dt.date(2026, 1, 31)), (2, 0, 5, dt.date(2026, 1, 31)),
             (3, -1, 5, dt.date(2026, 1, 31)), (4, None, 5, dt.date(2026, 1, 31)))
    out = O.extend_schedule(df, "n", "no", "due").collect()
    assert [(r["k"], r["no"], r["due"]) for r in out] == [
        (1, 6, dt.date(2026, 2, 28)), (1, 7, dt.date(2026, 3, 31))]


def test_assign_ordered_ids_equals_global_order(spark):
    rows = [(i % 7, f"s{(i * 37) % 11}", i) for i in range(500)]
    df = one(spark, "u int, s string, k int", *rows).repartition(7)
    ided = O.assign_ordered_ids(df, ["u", "s", "k"], "id").collect()
    want = sorted(rows)
    got = sorted(ided, key=lambda r: r["id"])
    assert [r["id"] for r in got] == list(range(1, 501))
    assert [(r["u"], r["s"], r["k"]) for r in got] == want


def test_latest_and_counts(spark):
    df = one(spark, "c int, n int, v string", (1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z"))
    last = {r["c"]: (r["n"], r["v"], r["cnt"]) for r in
            O.latest_per_key(df, "c", "n", cnt=F.count(F.lit(1))).collect()}
    assert last == {1: (3, "c", 3), 2: (1, "z", 1)}


def test_joins_and_filters(spark):
    facts = one(spark, "k int, y int", (1, 2024), (1, 2025), (2, 2025), (3, 2023))
    dims = one(spark, "k int, name string", (1, "a"), (2, "b"), (4, "d"))
    assert O.filter_keys(facts, [1], "k").count() == 2
    assert O.filter_keys(facts, dims.select("k"), "k").count() == 3
    peak = one(spark, "p long", (2025,))
    assert sorted(r["y"] for r in O.filter_below_peak(facts, "y", peak).collect()) == [2023, 2024]


def test_collect_ordered_keeps_nulls(spark):
    df = one(spark, "g int, o int, v decimal(18,2)", (1, 2, None), (1, 1, Decimal("1.50")),
             (1, 3, Decimal("2.00")))
    r = O.collect_ordered(df, "g", ["o"], "v", "vals", "n").first()
    assert r["vals"] == [Decimal("1.50"), None, Decimal("2.00")] and r["n"] == 3


def test_update_matching_and_empty_like(spark):
    table = one(spark, "a int, b int, c string", (1, 1, "x"), (1, 2, "y"), (2, 1, "z"))
    changes = one(spark, "a int, b int, c string", (1, 2, "new"))
    got = sorted(tuple(r) for r in sinks.update_matching(table, changes, ["a", "b"]).collect())
    assert got == [(1, 1, "x"), (1, 2, "new"), (2, 1, "z")]
    # keyed on one column, a change reaches every row with that value
    wide = sinks.update_matching(table, changes.select("b", "c"), ["b"]).collect()
    assert sorted(r["c"] for r in wide) == ["new", "x", "z"]
    assert sinks.empty_like(table).count() == 0 and sinks.empty_like(table).columns == table.columns


def test_audit_report_lines(spark):
    # a made-up row; "pw" stands for a secret that must stay out of the report
    df = one(spark, "id long, name string, secret string", (7, "Ana", "pw"))
    lines = audit_report(df, "id", {"NAME": "name", "ID": F.col("id")}).collect()
    assert sorted((r["etiqueta"], r["valor"]) for r in lines) == [("ID", "7"), ("NAME", "Ana")]


def test_full_refresh_and_recreate(spark, scratch_dir):
    from batchrules.sources.schemas import OUTPUT_SCHEMAS

    schema = OUTPUT_SCHEMAS["medico_servicio_comunidad"]
    target = f"{scratch_dir}/roster"
    rows = one(spark, schema.simpleString().replace("struct<", "").rstrip(">").replace(":", " "),
               (1, "U", " 00.000.001-1", "A B", "x@y", 1, "SAPU"))
    first = sinks.full_refresh(rows, target)
    second = sinks.full_refresh(rows.unionByName(rows), target)
    assert sinks.current_path(spark, target) == second != first
    assert sinks.read_table(spark, target, schema).count() == 2
    sinks.recreate_table(spark, "medico_servicio_comunidad_test", schema, second)
    assert spark.table("medico_servicio_comunidad_test").count() == 2
    spark.sql("DROP TABLE IF EXISTS medico_servicio_comunidad_test")
    # dropping the external table left the published rows in place
    assert sinks.read_table(spark, target, schema).count() == 2


def test_refused_stopped_and_late_loads(spark, scratch_dir, monkeypatch):
    from pyspark.sql.types import LongType, StructField, StructType

    schema = StructType([StructField("k", LongType())])
    target = f"{scratch_dir}/table"
    rows = one(spark, "k long", (1,), (2,))
    refused = sinks.publish_if_reconciled(spark, rows, target, schema, 3)
    assert not refused.published and refused.counts["stored"] == 2
    # A load stopped before its publication leaves a version folder behind.
    rows.write.parquet(f"{target}/v=00000000000000000000-stopped")
    assert sinks.read_table(spark, target, schema).count() == 0

    early, early_path = sinks._new_version(target)
    sinks.full_refresh(rows, target)
    rows.limit(1).write.parquet(early_path)
    sinks._publish_version(spark, target, early)
    assert sinks.read_table(spark, target, schema).count() == 1

    # Rows lost between the job and its folder keep the old version.
    scan = sinks.scan_table
    monkeypatch.setattr(sinks, "scan_table", lambda *a: scan(*a).limit(1))
    assert not sinks.publish_if_nonempty(spark, rows, target, schema).published
    assert sinks.current_path(spark, target) == early_path


@pytest.mark.parametrize("age,factor", [(64, "1.00"), (65, "0.98"), (70, "0.98"), (71, "0.95"),
                                        (80, "0.92"), (85, "0.90"), (86, "0.80"), (120, "0.80"),
                                        (121, None), (-1, "1.00")])
def test_senior_factor_bands(spark, age, factor):
    got = one(spark, "a int", (age,)).select(R.senior_factor("a")).first()[0]
    assert got == (Decimal(factor) if factor else None)


def test_whole_years_on_anniversaries(spark):
    df = one(spark, "b date", (dt.date(2016, 1, 20),), (dt.date(2016, 1, 21),),
             (dt.date(1961, 1, 20),), (None,))
    got = [r[0] for r in df.select(C.whole_years("b", dt.date(2026, 1, 20))).collect()]
    assert got == [10, 9, 65, None]


def test_small_helpers(spark):
    df = one(spark, "x long, d date, s string", (7, dt.date(2025, 3, 9), None))
    r = df.select(C.number_text("x"), C.default_if_null("s", "-"), C.date_text("d"),
                  *C.year_month("d"), C.month_start("d"), C.lower_text(F.lit("ÑU"))).first()
    assert tuple(r) == ("7", "-", "2025-03-09", 2025, 3, dt.date(2025, 3, 1), "ñu")
    stamped = C.with_process_date(df, dt.date(2026, 1, 20)).first()["fecha_proceso"]
    assert stamped == dt.date(2026, 1, 20)


def test_shuffle_partitions_sized_from_bytes(spark):
    from batchrules.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffle_partitions(spark, 10 * 1024**4) == 81920
        assert spark.conf.get("spark.sql.shuffle.partitions") == "81920"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_split_join_equals_plain_join(spark, how):
    # one key holds a third of the rows; some keys are NULL or have no match
    big_rows = [(7 if i % 3 == 0 else (None if i % 17 == 0 else i % 50), i) for i in range(900)]
    big = one(spark, "k int, v int", *big_rows)
    small = one(spark, "k int, name string", *[(k, f"n{k}") for k in range(0, 40)])
    hot = O.hot_keys(big, "k", hot_fraction=0.1)
    assert hot == [7]
    got = sorted(map(tuple, O.skew_split_join(big, small, "k", hot, how)
                     .select("k", "v", "name").collect()), key=repr)
    want = sorted(map(tuple, big.join(small, "k", how).select("k", "v", "name").collect()),
                  key=repr)
    assert got == want


def test_fine_arithmetic_matches_decimal_model(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal as D

    rng = random.Random(11)
    rates = [1100, 1200, 1300, 1700, 1900, 2000, 2300]
    factors = ["1.00", "0.98", "0.95", "0.92", "0.90", "0.80"]
    day = 86_400_000_000
    rows = []
    for _ in range(400):
        micros = rng.choice([rng.randrange(1, 10 * 365 * day), rng.randrange(1, day),
                             rng.randrange(1, 7) * day // 2])
        rows.append((rng.choice(rates), micros, rng.choice(factors)))
    # just below half a cent, and exactly half a cent (2000 * 216000 us = 0.005)
    rows.append((1300, 33_230_769, "1.00"))
    rows.append((2000, 216_000, "1.00"))
    df = one(spark, "r int, us long, f string", *rows).select(
        "r", "us", "f",
        R.fine_amount_from_micros("r", "us", F.col("f").cast("decimal(3,2)")).alias("fine"),
        R.days_late_rounded("us").alias("dias"),
        R.undiscounted_fine_from_micros("r", "us").alias("raw"))
    for r in df.collect():
        days = D(r["us"]) / D(day)
        exact = D(r["r"]) * D(r["us"]) * D(r["f"]) / D(day)
        assert r["fine"] == exact.quantize(D("0.01"), ROUND_HALF_UP), r
        assert r["dias"] == days.quantize(D("0.00001"), ROUND_HALF_UP), r
        raw = (D(r["r"]) * D(r["us"]) / D(day)).quantize(D("0.01"), ROUND_HALF_UP)
        assert r["raw"] == raw, r


def test_surname_letters_and_email_match_python_model(spark):
    import random

    rng = random.Random(5)
    alphabet = "abcdeñáéíóúüzKÑÁ "
    rows = []
    for i in range(300):
        n = rng.randrange(1, 9)
        surname = "".join(rng.choice(alphabet) for _ in range(n)).lstrip() or "x"
        rows.append((i, rng.choice([10, 20, 30, 40, 50, 60, 70]), surname,
                     rng.choice(["Urgencia", "Oncología", "U"]), rng.randrange(1, 99_999_999)))

    def at(s: str, pos: int) -> str:
        # the character at a 1-based position (negative from the end), '' if absent
        if pos > 0:
            return s[pos - 1] if len(s) >= pos else ""
        return s[pos] if len(s) >= -pos else ""

    def letters(status: int, surname: str) -> str:
        s = surname.lower()
        if status in (10, 60):
            return at(s, 1) + at(s, 2)
        if status in (20, 30):
            return at(s, 1) + at(s, -1)
        if status == 40:
            return at(s, -3) + at(s, -2)
        if status == 50:
            return at(s, -1)
        return ""

    df = one(spark, "i int, st int, s string, u string, run long", *rows).select(
        "i", R.surname_letters("st", "s").alias("l"),
        R.institutional_email("u", "s", "run").alias("e"))
    got = {r["i"]: (r["l"], r["e"]) for r in df.collect()}
    for i, st, s, u, run in rows:
        email = u[:2] + at(s, -3) + at(s, -2) + str(run)[-3:] + R.EMAIL_DOMAIN
        assert got[i] == (letters(st, s), email), (st, s, u, run)


def test_credentials_match_python_model(spark):
    import random

    rng = random.Random(9)
    as_of = dt.date(2026, 1, 20)
    statuses = {10: "Casado", 20: "Divorciado", 30: "Soltero", 40: "Viudo", 50: "Separado",
                60: "Unión civil", 70: "Otro"}
    names = ["Jo", "Ana", "Camila", "Ñandú", "Éric", "Li"]
    surnames = ["Li", "Soto", "Núñez", "Vega ", "O", "Echeverría"]
    # invented employees: RUNs, names, salaries and the derived passwords are made up for the test
    rows = []
    for i in range(200):
        born = dt.date(1950, 1, 1) + dt.timedelta(days=rng.randrange(0, 20000))
        hired = None if i % 9 == 0 else dt.date(1990, 1, 1) + dt.timedelta(
            days=rng.randrange(0, 13000))
        rows.append((100 + 10 * i, rng.randrange(1_000_000, 99_999_999), rng.choice("0123456789K"),
                     rng.choice(names), rng.choice(surnames), born, hired,
                     rng.randrange(350_000, 9_000_000), rng.choice(list(statuses))))

    def years(start: dt.date) -> int:
        return as_of.year - start.year - ((as_of.month, as_of.day) < (start.month, start.day))

    def at(s: str, pos: int) -> str:
        return (s[pos - 1] if len(s) >= pos else "") if pos > 0 else (
            s[pos] if len(s) >= -pos else "")

    def model(emp, run, dv, first, surname, born, hired, salary, status):
        s = surname.lower()
        letters = {10: at(s, 1) + at(s, 2), 60: at(s, 1) + at(s, 2), 20: at(s, 1) + at(s, -1),
                   30: at(s, 1) + at(s, -1), 40: at(s, -3) + at(s, -2), 50: at(s, -1)}
        tenure = "" if hired is None else str(years(hired)) + ("X" if years(hired) < 10 else "")
        user = (statuses[status][0].lower() + first[:3] + str(len(first)) + "*"
                + str(salary % 10) + dv + tenure)
        password = (str(run)[2] + str(born.year + 2) + f"{(salary - 1) % 1000:03d}"
                    + letters.get(status, "") + str(emp) + str(as_of.month) + str(as_of.year))
        return user, password

    df = one(spark, "e long, run long, dv string, f string, s string, b date, h date, "
                    "sal long, st int, stname string",
             *[r + (statuses[r[-1]],) for r in rows])
    out = df.select(
        "e", R.username("stname", "f", "sal", "dv", "h", as_of).alias("u"),
        R.initial_password("run", "b", "sal", "st", "s", "e", as_of).alias("p"))
    got = {r["e"]: (r["u"], r["p"]) for r in out.collect()}
    for r in rows:
        assert got[r[0]] == model(*r), r
