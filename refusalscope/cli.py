"""Command-line entry points for ``spark-submit``.

The whole report job, from landed delivery files::

    spark-submit --py-files refusalscope.zip refusalscope/cli.py report \\
        --payments s3a://bucket/pagamentos --orders s3a://bucket/pedidos \\
        --output s3a://bucket/relatorios --year 2025

Any job over a folder of tables, written as Parquet::

    spark-submit --py-files refusalscope.zip refusalscope/cli.py table-job refusal_rate_by_method_month \\
        --data s3a://bucket/warehouse --output s3a://bucket/marts/refusal_rate

The session is taken from ``spark-submit`` (master, resources and
``spark.checkpoint.dir`` come from the cluster's configuration).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from refusalscope.plans import analytics, jobs, models, outcomes, quality, recovery, report

log = logging.getLogger("refusalscope")

# Jobs over a folder of tables, by name: each takes (spark, data_dir).
TABLE_JOBS = {
    name: getattr(module, name)
    for module in (report, quality, outcomes, recovery, analytics, models)
    for name in dir(module)
    if not name.startswith("_")
    and name.islower()
    and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and getattr(module, name).__code__.co_varnames[:2] == ("spark", "data_dir")
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="refusalscope", description="Payment-refusal analytics jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="publish the refused-but-legitimate report of a year from landed files")
    rep.add_argument("--payments", required=True, help="folder of gzip JSON Lines payment files")
    rep.add_argument("--orders", required=True, help="folder of gzip ';' CSV order files")
    rep.add_argument("--output", required=True, help="folder that receives fraud_report/")
    rep.add_argument("--year", type=int, default=jobs.DEFAULT_YEAR)
    rep.add_argument("--single-file", action="store_true", help="write the report as one Parquet part file")

    tab = sub.add_parser("table-job", help="run one job over a folder of tables and write its result")
    tab.add_argument("name", choices=sorted(TABLE_JOBS))
    tab.add_argument("--data", required=True, help="folder holding payments.parquet, order_lines.parquet, ...")
    tab.add_argument("--output", required=True, help="Parquet folder for the result (replaced)")
    return parser


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run one command in an existing session (raises on failure)."""
    args = _parser().parse_args(argv)
    if args.command == "report":
        jobs.run_report_job(spark, args.payments, args.orders, args.output, args.year, args.single_file)
    else:
        TABLE_JOBS[args.name](spark, args.data).write.mode("overwrite").parquet(args.output)
        log.info("wrote %s to %s", args.name, args.output)


def main(argv: list[str] | None = None) -> int:
    """Run one command in its own session; returns the process exit code."""
    argv = list(sys.argv[1:] if argv is None else argv)
    command = _parser().parse_args(argv).command
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"refusalscope-{command}").getOrCreate()
    try:
        run(spark, argv)
        return 0
    except Exception:
        log.exception("job failed")
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
