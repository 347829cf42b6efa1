"""Run one job over a folder of tables and write its result.

    python -m batchrules late_payment_fines --tables /data/clinic --target /warehouse/pago_moroso \\
        --as-of 2026-01-20
    python -m batchrules defer_installments --tables /data/bank --requests /in/requests.parquet \\
        --target /warehouse/deferral --as-of 2026-01-20
    python -m batchrules defer_installments --tables /data/bank --credit 2001 --n 2 \\
        --target /warehouse/deferral --as-of 2026-01-20

Each job writes with the load rules of its table (append, checked refresh or a
new version) and prints a one-line JSON report of what it did.  Passwords are
never printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

JOBS = ("loyalty_points", "defer_installments", "employee_credentials", "late_payment_fines",
        "community_service_roster", "input_key_violations", "clean_visits",
        "visit_quarantine", "credit_quarantine", "payment_quarantine")


def _parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m batchrules", description=__doc__.split("\n")[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    p.add_argument("--target", required=True, help="table or folder the job writes")
    p.add_argument("--as-of", type=dt.date.fromisoformat, required=True, help="processing date")
    p.add_argument("--runs", type=lambda s: [int(n) for n in s.split(",")],
                   help="RUNs (12345678,7654321) that loyalty_points awards, one by one")
    p.add_argument("--table-name", default="medico_servicio_comunidad",
                   help="catalog table that community_service_roster recreates (default: %(default)s)")
    p.add_argument("--held-back", help="write roster rows that break a constraint here and publish "
                                       "the others, instead of refusing the whole roster")
    p.add_argument("--requests", help="deferral requests (nro_solic_credito, n) as Parquet")
    p.add_argument("--credit", type=int, help="defer this credit alone, by --n instalments")
    p.add_argument("--n", type=int, help="instalments that --credit is deferred by")
    return p.parse_args(argv)


def run(spark, args: argparse.Namespace) -> dict:
    """Run the job named in ``args`` on ``spark`` and return its report."""
    from batchrules.plans.bank import deferral, loyalty, portfolio
    from batchrules.plans.clinic import fines, payments, roster, visits
    from batchrules.plans.hr import credentials
    from batchrules.sources.checks import input_key_violations
    from batchrules.sources.schemas import INPUT_KEYS
    from batchrules.sources.sinks import full_refresh
    from batchrules.sources.tables import tables

    t = tables(spark, args.tables)
    if args.job == "loyalty_points" and args.runs:
        runs = spark.createDataFrame([(n,) for n in args.runs], "numrun long")
        served = loyalty.award_points_for_runs(t.cliente, t.code_table("tipo_cliente"),
                                               t.credito_cliente, runs, args.as_of, args.target)
        return {"job": args.job, "appended_to": args.target,
                "runs": {r["numrun"]: r["estado"] for r in served.collect()}}
    if args.job == "loyalty_points":
        points = loyalty.loyalty_points(t.cliente, t.code_table("tipo_cliente"),
                                        t.credito_cliente, args.as_of)
        loyalty.publish_loyalty_points(points, args.target)
        return {"job": args.job, "appended_to": args.target}
    if args.job == "defer_installments":
        one = args.credit is not None and args.n is not None
        if one == bool(args.requests):
            raise SystemExit("defer_installments needs either --requests or --credit and --n")
        requests = spark.createDataFrame([(args.credit, args.n)], "nro_solic_credito long, n int") if one \
            else spark.read.parquet(args.requests)
        result = deferral.defer_installments(t.cuota_credito_cliente, t.credito_cliente,
                                             t.cliente, requests, args.as_of)
        deferral.write_deferral(result, args.target)
        return {"job": args.job, "written_to": args.target,
                "rejected": result.rejects.count()}
    if args.job == "employee_credentials":
        report = credentials.publish_employee_credentials(
            spark, t.empleado, t.code_table("estado_civil"), args.as_of, args.target)
    elif args.job == "late_payment_fines":
        rows = fines.late_payment_fines(t.paciente, t.atencion, t.pago_atencion,
                                        t.code_table("especialidad"), args.as_of)
        report = fines.publish_late_payment_fines(spark, rows, args.target)
    elif args.job == "community_service_roster":
        rows = roster.community_service_roster(t.medico, t.code_table("unidad"), t.atencion,
                                               args.as_of)
        if args.held_back:
            report = roster.publish_valid_rows(spark, rows, args.target, args.held_back,
                                               args.table_name)
        else:
            report = roster.publish_roster(spark, rows, args.target, args.table_name)
    elif args.job == "clean_visits":
        visits.write_clean_visits(t.atencion, args.target)
        return {"job": args.job, "written_to": args.target}
    elif args.job == "visit_quarantine":
        visits.write_visit_quarantine(t.atencion, t.paciente, t.medico, t.code_table("especialidad"),
                                      f"{args.target}/quarantine", f"{args.target}/clean")
        return {"job": args.job, "written_to": args.target}
    elif args.job == "credit_quarantine":
        portfolio.write_credit_quarantine(t.credito_cliente, t.cliente,
                                          f"{args.target}/quarantine", f"{args.target}/clean")
        return {"job": args.job, "written_to": args.target}
    elif args.job == "payment_quarantine":
        payments.write_payment_quarantine(t.pago_atencion, t.atencion,
                                          f"{args.target}/quarantine", f"{args.target}/clean")
        return {"job": args.job, "written_to": args.target}
    else:
        found = input_key_violations({name: t[name] for name in INPUT_KEYS})
        path = full_refresh(found, args.target)
        return {"job": args.job, "written_to": path}
    return {"job": args.job, "target": report.target, "published": report.published,
            "counts": report.counts, "reason": report.reason}


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point: parse the arguments, run the job, print the report."""
    args = _parse(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"batchrules-{args.job}").getOrCreate()
    print(json.dumps(run(spark, args), default=str))


if __name__ == "__main__":
    main()
