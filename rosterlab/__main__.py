"""Command line: run a report job or write one query's result.

Examples (also usable as ``spark-submit -m``-style scripts)::

    python -m rosterlab analyser --tables /data/snapshots --out /data/reports/2021
    python -m rosterlab analyser --strict --tables /data/snapshots --out /data/strict
    python -m rosterlab calculator --tables /data/snapshots --out /data/trades
    python -m rosterlab season --tables /data/snapshots --out /data/season --labels
    python -m rosterlab query trade_targets --tables /data/snapshots --out /data/targets \\
        --season 2021 --league 123 --team "Some Team"

The Spark session comes from the environment (``spark-submit`` settings or
a local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlab.plans import analyser, calculator, jobs, season_report
from rosterlab.sources.reports import write_csv
from rosterlab.sources.tables import DEFAULT_SEASON, Snapshot


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and name != "snapshot" and fn.__module__ == jobs.__name__
    )


def _rows_of_team(result: DataFrame, team: str) -> DataFrame:
    """The rows that answer for one franchise."""
    for column in ("for_franchise", "franchise_name"):
        if column in result.columns:
            return result.where(F.col(column) == F.lit(team))
    raise SystemExit("this query has no franchise to choose by")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rosterlab", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("analyser", help="all roster analyser reports")
    run.add_argument("--strict", action="store_true", help="strict targets, consensus list")

    sub.add_parser("calculator", help="team assets and trade package values")

    season = sub.add_parser("season", help="weekly points, standings and MVPs")
    season.add_argument("--labels", action="store_true", help="display headers for standings")

    query = sub.add_parser("query", help="write one query's result")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    query.add_argument("--team", help="franchise name (default all)")

    for p in (run, query):
        p.add_argument("--season", type=int, default=DEFAULT_SEASON)
        p.add_argument("--league", action="append", help="league id (repeatable; default all)")

    for p in (run, query, season, sub.choices["calculator"]):
        p.add_argument("--tables", required=True, help="folder of snapshot tables")
        p.add_argument("--out", required=True, help="output folder")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rosterlab-{args.command}").getOrCreate()

    if args.command == "analyser":
        options = analyser.STRICT if args.strict else analyser.STANDARD
        analyser.write_analyser_reports(
            spark, args.tables, args.out, args.season, args.league, options
        )
    elif args.command == "calculator":
        calculator.write_trade_calculator(spark, args.tables, args.out)
    elif args.command == "season":
        season_report.write_season_report(spark, args.tables, args.out, args.labels)
    else:
        chosen = Snapshot(spark, args.tables, args.season, args.league)
        result = getattr(jobs, args.name)(spark, chosen)
        if args.team is not None:
            result = _rows_of_team(result, args.team)
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.parquet(args.out)


if __name__ == "__main__":
    main()
