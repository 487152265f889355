"""Programs for the command line and ``spark-submit``: ``python -m quarry.commands PROGRAM ARGUMENTS``.

The programs share nothing but files.  Tables are Parquet paths, an index is named by its root.

========== ==================================================================
index      build an index of a table with ``doc_id`` and ``text``
update     load more documents into an index, replacing those with the same id
inspect    print chunks and documents of each shard
vocabulary write the words of an index and how often they occur as one CSV file
search     print the best chunks for a text
evaluate   write the report on probe pairs and analogies as one CSV file
========== ==================================================================

The exit code is 0 if all went well, 1 for missing or wrong arguments, 2 if the index root does not
exist, and 3 if it holds no index.  The reason is printed to the error output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.model_client import http_transport
from quarry.plans.evaluation import probe_report
from quarry.plans.index import EMBEDDERS, build_index, build_model_index, inspect, search_index, upsert_documents
from quarry.plans.stored_search import vocabulary
from quarry.session import ship_package
from quarry.sources import index_store as store
from quarry.sources.csv_files import write_single_csv


class WrongArguments(ValueError):
    """Arguments that a program cannot work with."""


class Parser(argparse.ArgumentParser):
    def error(self, message: str) -> None:
        raise WrongArguments(f"{self.prog}: {message}")


def _parser() -> Parser:
    parser = Parser(prog="quarry")
    programs = parser.add_subparsers(dest="program", required=True)

    def program(name: str, *paths: str) -> argparse.ArgumentParser:
        own = programs.add_parser(name)
        for path in paths:
            own.add_argument(f"--{path}", required=True)
        return own

    def model(own: argparse.ArgumentParser) -> None:
        own.add_argument("--model", help="name of the model that a service is asked for")
        own.add_argument("--endpoint", help="address of the embedding service")

    index = program("index", "documents", "root")
    index.add_argument("--shards", type=int, default=2)
    index.add_argument("--embedder", choices=sorted(EMBEDDERS), default="seeded")
    model(index)
    model(program("update", "documents", "root"))
    program("inspect", "root")
    program("vocabulary", "root", "output")
    search = program("search", "root", "text")
    search.add_argument("-k", type=int, default=5)
    model(search)
    program("evaluate", "pairs", "analogies", "output")
    return parser


def _print(rows: DataFrame) -> int:
    """Print a report of bounded size, tab-separated; returns its number of rows."""
    found = rows.collect()
    print("\t".join(rows.columns))
    for row in found:
        print("\t".join("" if v is None else f"{v:.5f}" if isinstance(v, float) else str(v) for v in row))
    return len(found)


def run(spark: SparkSession, arguments: list[str]) -> int:
    """Run one program; returns how many chunks, words, hits or lines it stored or printed."""
    args = _parser().parse_args(arguments)
    ship_package(spark)
    client = http_transport(args.endpoint) if getattr(args, "endpoint", None) else None
    if getattr(args, "output", None) and store.path_exists(spark, args.output):
        raise WrongArguments(f"quarry {args.program}: {args.output} exists already")
    if args.program == "index":
        docs = spark.read.parquet(args.documents)
        if args.model:
            return build_model_index(spark, docs, args.root, args.model, client, n_shards=args.shards).count()
        return build_index(spark, docs, args.root, n_shards=args.shards, embedder=args.embedder).count()
    if args.program == "update":
        return upsert_documents(spark, args.root, spark.read.parquet(args.documents), model=args.model, client=client).count()
    if args.program == "inspect":
        return _print(inspect(store.scan_index(spark, args.root)).drop("first_text").orderBy("shard"))
    if args.program == "vocabulary":
        write_single_csv(vocabulary(spark, args.root).orderBy(F.desc("freq"), "word"), args.output)
        return spark.read.option("header", True).csv(args.output).count()
    if args.program == "search":
        if not args.text.strip():
            raise WrongArguments("quarry search: the text is empty")
        store.scan_index(spark, args.root)
        query = spark.createDataFrame([(1, args.text)], "query_id long, text string")
        hits = search_index(spark, args.root, query, args.k, model=args.model, client=client)
        return _print(hits.select("rank", F.col("score").cast("double"), "doc_id", "chunk_id", "snippet").orderBy("rank"))
    report = probe_report(spark.read.parquet(args.pairs), spark.read.parquet(args.analogies))
    write_single_csv(report, args.output)
    return spark.read.option("header", True).csv(args.output).count()


def outcome(spark: SparkSession, arguments: list[str]) -> tuple[int, int | None]:
    """Run one program; returns its exit code and, unless it failed, what ``run`` returns."""
    try:
        return 0, run(spark, arguments)
    except WrongArguments as wrong:
        code, reason = 1, wrong
    except store.MissingRoot as missing:
        code, reason = 2, missing
    except store.IndexStateError as state:
        code, reason = 3, state
    print(reason, file=sys.stderr)
    return code, None


def main() -> int:
    spark = SparkSession.builder.appName("quarry").getOrCreate()
    return outcome(spark, sys.argv[1:])[0]


if __name__ == "__main__":
    sys.exit(main())
