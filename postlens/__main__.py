"""Runs reports and keeps stores from the command line.

    python -m postlens hashtag_queries.top_hashtags /data/tables /data/reports/top_hashtags
    python -m postlens rank-days /data/tables /stores/ranking 2020-03-01 2020-03-10
    python -m postlens serve-ranking /stores/ranking 2020-03-08 --start 11 --end 500

A report is any ``(spark, tables_dir)`` function of ``postlens.plans`` or
``postlens.streaming.queries``, stored as Parquet in a new folder.  Stores are
named folders that later runs of the same commands go on with.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import sys

from pyspark.sql import SparkSession

from postlens.plans import archive_jobs, archive_queries, erasure_jobs, insight_jobs, profile_store, ranking_store
from postlens.session import build_session

PACKAGES = ("postlens.plans.", "postlens.streaming.")


def resolve(report: str):
    """The (spark, tables_dir) function named ``module.function``."""
    module_name, _, function_name = report.rpartition(".")
    for package in PACKAGES:
        try:
            module = importlib.import_module(package + module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, function_name):
            return getattr(module, function_name)
    raise SystemExit(f"unknown report {report!r}; name it as module.function, e.g. hashtag_queries.top_hashtags")


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    resolve(args.report)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


def rank_days(spark: SparkSession, args: argparse.Namespace) -> None:
    ranking_store.rank_days(spark, args.tables, args.store, args.first, args.last)


def serve_ranking(spark: SparkSession, args: argparse.Namespace) -> None:
    slice_ = ranking_store.serve_ranking(spark, args.store, args.day, args.start, args.end)
    for row in slice_.orderBy("rank").toLocalIterator():
        print(row.day, row.rank, row.hashtag, row.times, sep="\t")


def trending(spark: SparkSession, args: argparse.Namespace) -> None:
    ranking_store.store_trending(archive_queries.posts(spark, args.tables), args.store, args.first, args.last, args.k)


def load_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    profile_store.load(spark, args.tables, args.store, args.column)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    archive_jobs.refresh_results(archive_queries.lines(spark, args.tables), args.store)


def sketch_authors(spark: SparkSession, args: argparse.Namespace) -> None:
    insight_jobs.store_sketches(archive_queries.posts(spark, args.tables), args.store)


def weekly_reach(spark: SparkSession, args: argparse.Namespace) -> None:
    found = insight_jobs.weekly_reach(spark, args.store, args.first, args.last)
    found.write.mode("errorifexists").parquet(args.out)


def erase_account(spark: SparkSession, args: argparse.Namespace) -> None:
    erasure_jobs.erase_account(spark, args.tables, args.store, args.account)


#: Each command with its function, what it does, and its arguments; those with a default are options.
TABLES = ("tables", str, "folder holding tweets.parquet, tweet_lines.parquet and result_cells.parquet")
STORE = ("store", str, "folder of the store, made by the first run")
DAYS = (("first", dt.date.fromisoformat, "first day"), ("last", dt.date.fromisoformat, "last day"))
COMMANDS = {
    "report": (report, "store a report as Parquet", ("report", str, "module.function"), TABLES, ("out", str, "new folder")),
    "rank-days": (rank_days, "rank the hashtags of some days into a store", TABLES, STORE, *DAYS),
    "serve-ranking": (serve_ranking, "print a slice of a stored day", STORE, ("day", dt.date.fromisoformat, "day"),
                      ("start", int, "first rank", 1), ("end", int, "last rank", 10)),
    "trending": (trending, "store the hashtags on the rise", TABLES, STORE, *DAYS, ("k", int, "tags for each day", 100)),
    "load-profiles": (load_profiles, "load one column of the hashtag profiles",
                      ("column", str, "counts or users"), TABLES, STORE),
    "sketch-authors": (sketch_authors, "store daily sketches of each hashtag's authors", TABLES, STORE),
    "weekly-reach": (weekly_reach, "estimate each hashtag's authors in the week up to each day, from stored sketches",
                     STORE, *DAYS, ("out", str, "new folder")),
    "erase-account": (erase_account, "write the archive and the results anew without an account",
                      ("account", int, "number of the account"), TABLES, ("store", str, "new folder")),
    "refresh": (refresh, "rebuild and publish all results from the raw lines", TABLES, STORE),
}


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and "." in argv[0]:  # a report may be named without its command
        argv.insert(0, "report")
    parser = argparse.ArgumentParser(prog="postlens", description="Reports and stores of a social-media archive.")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, (_, purpose, *arguments) in COMMANDS.items():
        command = commands.add_parser(name, help=purpose)
        for argument, kind, text, *default in arguments:
            if default:
                command.add_argument(f"--{argument}", type=kind, help=text, default=default[0])
            else:
                command.add_argument(argument, type=kind, help=text)
    args = parser.parse_args(argv)
    COMMANDS[args.command][0](build_session(f"postlens {args.command}"), args)


if __name__ == "__main__":
    main()
