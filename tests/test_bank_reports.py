"""Bank credit and instalment reports: SQL checks and the distinct-borrower estimate."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from batchrules.plans import sql_text
from batchrules.plans.bank import customers, loyalty, portfolio
from batchrules.sources.schemas import INPUT_SCHEMAS, OUTPUT_SCHEMAS
from batchrules.sources.sinks import current_path
from batchrules.sources.tables import scan_table
from tests.conftest import assert_same_rows, duck

NAMES = ["customer_credit_totals_by_year", "credit_portfolio_by_type", "top_borrowers",
         "credit_schedule_reconciliation", "orphan_credits", "customer_run_duplicates",
         "outstanding_balance_per_customer", "last_installment_per_credit",
         "prior_year_credit_counts", "overdue_installments",
         "installment_collection_by_month", "portfolio_at_risk_by_month_end"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    df = getattr(portfolio, f"{name}_query")(spark, sf001)
    assert_same_rows(df, duck(sf001), sql_text("batchrules.plans.bank", name))


@pytest.mark.parametrize("name", ["credit_portfolio_by_type", "outstanding_balance_per_customer",
                                  "customer_run_duplicates", "orphan_credits",
                                  "portfolio_at_risk_by_month_end"])
def test_odd_rows_match_sql(spark, odd, name):
    df = getattr(portfolio, f"{name}_query")(spark, odd)
    assert_same_rows(df, duck(odd), sql_text("batchrules.plans.bank", name))


def test_distinct_borrower_estimate_within_error(spark, sf001):
    got = {r["mes"]: (r["creditos"], r["clientes_aprox"]) for r in
           portfolio.approx_distinct_borrowers_by_month_query(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute("""
        SELECT date_trunc('month', fecha_solic_cred)::DATE, count(DISTINCT nro_solic_credito),
               count(DISTINCT nro_cliente)
        FROM credito_cliente GROUP BY 1""").fetchall()}
    assert set(got) == set(exact)
    assert all(got[m][0] == exact[m][0] and got[m][1] >= 1 for m in exact)
    within = sum(abs(got[m][1] - exact[m][1]) <= 0.10 * exact[m][1] for m in exact)
    assert within >= 0.95 * len(exact)


D = dt.date


def made_up(spark, table, *rows):
    """Rows of an input table, invented for these tests."""
    return spark.createDataFrame(list(rows), INPUT_SCHEMAS[table])


def test_portfolio_at_risk_follows_what_was_known_each_month(spark):
    credits = made_up(spark, "credito_cliente", (1, 10, 1, D(2025, 9, 10), None), (1, 10, 1, D(2025, 9, 10), None),
                      (2, 10, 1, D(2025, 9, 30), None), (3, 10, 1, D(2025, 8, 31), None))
    instalments = made_up(
        spark, "cuota_credito_cliente",
        (1, 1, D(2025, 9, 15), Decimal(100), D(2025, 11, 30), Decimal(1)),  # open until the day before it is paid
        (1, 2, D(2025, 12, 15), Decimal(50), None, None),
        (2, 1, D(2025, 9, 30), None, None, None),                          # no value counts as 0
        (4, 1, D(2025, 1, 1), Decimal(999), None, None))                   # a credit that does not exist
    got = portfolio.portfolio_at_risk_by_month_end(instalments, credits, D(2026, 1, 20)).collect()
    assert sorted((r[0].month, *map(int, r[1:])) for r in got) == [
        (8, 0, 0, 0, 0), (9, 2, 150, 0, 0),
        (10, 2, 150, 150, 0),  # credit 1 is 46 days late, credit 2 31 days but worth nothing
        (11, 2, 50, 0, 0), (12, 2, 50, 0, 0)]


def test_no_credits_no_months(spark):
    got = portfolio.portfolio_at_risk_by_month_end(
        made_up(spark, "cuota_credito_cliente"), made_up(spark, "credito_cliente"), D(2026, 1, 20))
    assert got.count() == 0


def test_last_installment_keeps_its_nulls(spark):
    got = portfolio.last_installment_per_credit(made_up(
        spark, "cuota_credito_cliente", (1, 1, D(2025, 1, 1), Decimal(5), D(2025, 1, 2), Decimal(5)),
        (1, 3, D(2025, 3, 1), None, None, None), (1, 3, D(2025, 3, 1), None, None, None))).collect()
    assert [tuple(r) for r in got] == [(1, 3, D(2025, 3, 1), None, None, None, 2)]


PEOPLE = [(7, 500, "1", "Ana", None, "Rojas", None, 1), (3, 500, "1", "Ana M", None, "Rojas", None, 2),
          (4, 600, "2", "Luis", None, "Soto", None, 1), (5, 700, "3", "Eva", None, "Diaz", None, 9)]


def test_merged_customers_keep_all_credits(spark, scratch_dir):
    people = made_up(spark, "cliente", *PEOPLE)
    credits = made_up(spark, "credito_cliente", (1, 7, 1, D(2025, 1, 1), None), (2, 3, 1, D(2025, 1, 1), Decimal(9)),
                      (2, 3, 1, D(2025, 1, 1), Decimal(9)), (3, 99, 1, D(2025, 1, 1), Decimal(1)))
    folder = customers.write_merged_customers(people, credits, scratch_dir)
    assert current_path(spark, scratch_dir) == folder
    kept = scan_table(spark, f"{folder}/cliente", INPUT_SCHEMAS["cliente"])
    merged = scan_table(spark, f"{folder}/credito_cliente", INPUT_SCHEMAS["credito_cliente"])
    assert sorted(map(tuple, kept.collect())) == sorted(PEOPLE[1:])
    assert sorted((r[0], r[1]) for r in merged.collect()) == [(1, 3), (2, 3), (3, 99)]
    again = customers.merge_duplicate_customers(kept, merged)[1]
    assert again.where("nro_cliente <> nro_cliente_original").count() == 0


def test_merge_matches_sql(spark, odd):
    assert_same_rows(customers.merge_duplicate_customers_query(spark, odd), duck(odd),
                     sql_text("batchrules.plans.bank", "merge_duplicate_customers"))


def test_each_listed_run_is_served_or_explained(spark, scratch_dir):
    people = made_up(spark, "cliente", *PEOPLE, (6, 800, "4", "Paz", None, "Vera", None, 1))
    types = made_up(spark, "tipo_cliente", (1, "Pensionados"), (2, "Otros"))
    credits = made_up(spark, "credito_cliente", *[
        (n, owner, 1, D(2025, 5, 1), Decimal(250_000)) for n, owner in enumerate((7, 3, 4, 5))],
        (9, 6, 1, D(2024, 12, 31), Decimal(1)))
    runs = spark.createDataFrame([(r,) for r in (500, 600, 600, 700, 800, 1)], "numrun long")
    got = loyalty.award_points_for_runs(people, types, credits, runs, D(2026, 1, 20), f"{scratch_dir}/points")
    assert {r[0]: (r[1], r[2], r[4]) for r in got.collect()} == {
        500: ("varios", None, None), 600: ("otorgado", 4, 2400), 700: ("sin_datos", None, None),
        800: ("sin_datos", None, None), 1: ("sin_datos", None, None)}
    assert got.count() == 5
    stored = scan_table(spark, f"{scratch_dir}/points", OUTPUT_SCHEMAS["cliente_todosuma"]).collect()
    assert [r["nro_cliente"] for r in stored] == [4]
