"""Command-line interface: ``python -m filmlake <command> <lake> ...``. Results are printed as JSON Lines."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from filmlake import schemas
from filmlake.jobs import change, indexing, layers, load, maintenance, refresh
from filmlake.jobs.serving import look_up, query_warehouse
from filmlake.operators import gold, serving
from filmlake.operators.extras import extra_keys
from filmlake.operators.filtering import filter_films
from filmlake.runtime import temporary_results
from filmlake.search import ranking
from filmlake.search.relevance import search_by_relevance
from filmlake.session import build_session
from filmlake.sources import bulk, requests
from filmlake.sources.database import Database
from filmlake.sources.editions import TARGET_FILE_BYTES
from filmlake.sources.lake import Lake
from filmlake.streaming.landing import LandingStream

CommandResult = DataFrame | dict[str, Any] | list[dict[str, Any]] | None
Handler = Callable[[Lake, argparse.Namespace], CommandResult]

_COMMANDS: dict[str, tuple[Handler, dict[str, dict[str, Any]]]] = {}
_REQUEST_ARGS = {
    "requests": {
        "help": "a Parquet table of requests, or a local .json file with a single request"
    }
}
_PAGINATION_ARGS = {"--limit": {"type": int}, "--offset": {"type": int}}


def _command(
    name: str, arguments: dict[str, dict[str, Any]] | None = None
) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = handler, arguments or {}
        return handler

    return register


def _read_requests(
    lake: Lake, path: str, table: str, from_json: Callable[..., DataFrame]
) -> DataFrame:
    if path.lower().endswith(".json"):
        return from_json(lake.spark, json.loads(Path(path).read_text(encoding="utf-8")))
    return lake.spark.read.schema(schemas.INPUTS[table]).parquet(path)


@_command(
    "init",
    {
        "--adopt": {
            "help": "existing Parquet data that becomes bronze if there is none yet"
        }
    },
)
def _init(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Create the missing bronze, silver and gold tables, the latter also in the database if one is given."""
    if args.adopt and not lake.bronze.version():
        load.register_bronze_table(lake, args.adopt)
    return refresh.initialize(lake)


@_command("seed", {"folder": {}})
def _seed(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Load the CSV and JSON files of a folder and refresh all layers."""
    result = load.load_files(lake, args.folder)
    return {"added": result.count, "refused_files": result.refused.count()}


@_command(
    "watch",
    {
        "folder": {},
        "--every": {"type": int, "help": "keep running, looking every so many seconds"},
    },
)
def _watch(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Load the files that have landed in a folder since the last run."""
    stream = LandingStream(lake, args.folder)
    stream.run(args.every)
    return stream.load_log().groupBy("status").agg(count("*").alias("files"))


@_command(
    "ingest",
    {
        "feed": {"help": "a .csv, .json, .jsonl or .parquet path or glob"},
        "--split-csv": {
            "action": "store_true",
            "help": "no cell has a line break, so tasks may share a file",
        },
    },
)
def _ingest(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Load a large feed of raw records and refresh all layers."""
    feed_df = bulk.read_feed(lake.spark, args.feed, multiline_csv=not args.split_csv)
    result = load.load_batches(lake, feed_df)
    return {
        "added": result.count,
        "refused_files": 0 if result.refused is None else result.refused.count(),
    }


@_command("create", _REQUEST_ARGS)
def _create(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Insert records."""
    result = load.create_records(
        lake,
        _read_requests(lake, args.requests, "create_requests", requests.create_request),
    )
    return {"added": result.count, "rejected_requests": result.refused.count()}


def _summarize_result(result: change.Change) -> CommandResult:
    outcome_counts = dict(result.outcomes.groupBy("outcome").count().collect())
    return {
        "rows": result.count,
        "ids": outcome_counts,
        "rejected_requests": result.rejected.count(),
    }


@_command("update", _REQUEST_ARGS)
def _update(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Set fields of stored films by id."""
    requests_df = _read_requests(
        lake, args.requests, "update_requests", requests.update_request
    )
    return _summarize_result(change.update_records(lake, requests_df))


@_command("delete", _REQUEST_ARGS)
def _delete(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Delete stored films by id."""
    requests_df = _read_requests(
        lake, args.requests, "delete_requests", requests.delete_request
    )
    return _summarize_result(change.delete_records(lake, requests_df))


@_command(
    "soft-delete",
    _REQUEST_ARGS
    | {"--undo": {"action": "store_true", "help": "clear the flags instead"}},
)
def _soft_delete(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Flag search documents as deleted, by id. Bronze keeps the films."""
    requests_df = _read_requests(
        lake, args.requests, "delete_requests", requests.delete_request
    )
    return {
        "documents": indexing.mark_deleted(lake, requests_df, deleted=not args.undo)
    }


@_command("repair")
def _repair(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Clean the stored rows again and correct stale ids."""
    return {"rows": change.repair_bronze(lake)}


@_command("merge-duplicates")
def _merge_duplicates(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Merge the duplicates of each film into its first row."""
    return {"removed": maintenance.merge_duplicates(lake).count()}


@_command(
    "compact",
    {
        "tables": {
            "nargs": "*",
            "help": "such as bronze_movies, dim_movie or search_postings; by default all",
        },
        "--target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    },
)
def _compact(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Compact the small files in each table."""
    tables = lake.tables()
    if unknown := set(args.tables) - set(tables):
        raise ValueError(
            f"Unknown tables {sorted(unknown)}: expected any of {', '.join(tables)}"
        )
    return {
        name: asdict(maintenance.compact(tables[name], args.target_bytes))
        for name in args.tables or tables
    }


@_command("obsolete")
def _obsolete(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """List superseded files and orphan files from failed writes, for a retention job to remove."""
    return list(map(asdict, maintenance.list_obsolete(lake, args.keep_editions or 0)))


@_command("status")
def _status(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print the current bronze version and the version each layer is synced to."""
    return refresh.get_layer_versions(lake)


@_command(
    "refresh",
    {
        "--full": {"action": "store_true", "help": "rebuild even what is up to date"},
        "--keep-flags": {
            "action": "store_true",
            "help": "let soft deletes outlast a full refresh",
        },
    },
)
def _refresh(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Bring the index, silver, gold and the key tables up to date with bronze, which finishes any interrupted job."""
    if args.full:
        refresh.full_refresh(lake, keep_flags=args.keep_flags)
    return {
        "refreshed": refresh.LAYERS if args.full else refresh.incremental_refresh(lake)
    }


@_command("publish")
def _publish(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Copy the gold tables to the database given by --jdbc-url."""
    return layers.publish_gold(lake)


@_command("gold", {"table": {"choices": list(schemas.GOLD)}})
def _gold(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print a gold table, from the database if one is given."""
    df = (
        lake.database.read(lake.spark, args.table)
        if lake.database
        else lake.gold[args.table].read()
    )
    return gold.sort_by_key(args.table, df)


@_command("lookup", {"identifier": {"help": "an id or an exact title"}})
def _lookup(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print the bronze records of a film."""
    matches_df = look_up(lake, requests.lookup_request(lake.spark, args.identifier))
    return matches_df.dropna(subset="record").select("record.*").orderBy("seq")


@_command("extras")
def _extras(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """List the extra source columns that are not part of the film schema."""
    return extra_keys(lake.bronze.read()).orderBy("column_name")


@_command("page", {"--page": {"type": int}, "--size": {"type": int}})
def _page(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print one page of bronze."""
    request_df = requests.page_request(lake.spark, args.page, args.size)
    return serving.page_records(lake.bronze.read(), request_df).orderBy("row_no")


_FILTERS = {
    "country": str,
    "language": str,
    "min_score": float,
    "start_date": date.fromisoformat,
    "end_date": date.fromisoformat,
}


@_command(
    "filter",
    {
        **{
            f"--{name.replace('_', '-')}": {"type": arg_type}
            for name, arg_type in _FILTERS.items()
        },
        "--from-bronze": {
            "action": "store_true",
            "help": "answer from bronze, which may be ahead of the star",
        },
        **_PAGINATION_ARGS,
    },
)
def _filter(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print one page of the films in the warehouse that match the given filters."""
    filters = {name: getattr(args, name) for name in _FILTERS}
    request_df = requests.filter_request(lake.spark, args.limit, args.offset, **filters)
    films_df = (
        filter_films(lake.bronze.read(), request_df)
        if args.from_bronze
        else query_warehouse(lake, request_df)
    )
    return films_df.orderBy("match_no")


@_command(
    "search",
    {
        "query": {},
        "--match": {"choices": ["exact", "fuzzy", "relevance"], "default": "fuzzy"},
        "--hide-deleted": {"action": "store_true"},
        **_PAGINATION_ARGS,
    },
)
def _search(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Print one page of search hits."""
    collection = ranking.Collection.stored_in(lake.index)
    if args.hide_deleted:
        collection = collection.without_deleted()
    request_df = requests.search_request(
        lake.spark, args.query, args.limit, args.offset
    )
    if args.match == "relevance":
        hits_df = search_by_relevance(collection, request_df)
    else:
        hits_df = ranking.search(collection, request_df, fuzzy=args.match == "fuzzy")
    return ranking.with_films(
        collection, hits_df.select("id", "hit_rank", "total_hits")
    ).orderBy("hit_rank")


@_command(
    "import-documents",
    {"lines": {"help": "a Parquet table of upsert, update and delete lines"}},
)
def _import_documents(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Apply bulk changes to the search index."""
    imports_df = lake.spark.read.schema(schemas.INPUTS["document_imports"]).parquet(
        args.lines
    )
    return (
        indexing.import_documents(lake, imports_df)
        .groupBy("existed", "remains")
        .agg(count("*").alias("ids"))
    )


@_command("audit")
def _audit(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Count the documents that differ between the search index and bronze."""
    return (
        indexing.audit_index(lake).groupBy("drift").agg(count("*").alias("documents"))
    )


@_command("export", {"folder": {"help": "a folder that does not exist yet"}})
def _export(lake: Lake, args: argparse.Namespace) -> CommandResult:
    """Write the indexed films as JSON Lines."""
    return {
        "films": indexing.export_films(lake.index.documents.read(), args.folder).count()
    }


def _field_weights(text: str) -> dict[str, int]:
    weights = {
        field: int(weight)
        for field, weight in (pair.split("=") for pair in text.split(","))
    }
    if any(
        "string" not in schemas.DOCUMENT_TYPES.get(field, "") or field == "crew"
        for field in weights
    ):
        raise argparse.ArgumentTypeError(
            f"Only text fields can be searched, not all of {', '.join(weights)}"
        )
    return weights


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="filmlake", description="Keep and query a film catalogue on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument("lake", help="the root folder of the lake")
        for argument, options in arguments.items():
            command.add_argument(argument, **options)
        for layer in ("bronze", "silver", "gold"):
            command.add_argument(
                f"--{layer}", help=f"where {layer} lies, if not under the root"
            )
        command.add_argument(
            "--jdbc-url", help="a database that serves the gold tables"
        )
        command.add_argument(
            "--jdbc-options",
            help="a local JSON file with its options, such as user and password",
        )
        command.add_argument(
            "--fields",
            type=_field_weights,
            help="fields and weights other than the index's own, as in name=5,status=1; a job stores them in the index",
        )
        command.add_argument(
            "--keep-editions",
            type=int,
            help="spare so many earlier editions for readers, and remove this run's own files from before them",
        )
    return parser


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    jdbc_options = (
        json.loads(Path(args.jdbc_options).read_text(encoding="utf-8"))
        if args.jdbc_options
        else {}
    )
    database = Database(args.jdbc_url, jdbc_options) if args.jdbc_url else None
    layer_paths = {"bronze": args.bronze, "silver": args.silver, "gold": args.gold}
    lake_options = {
        "database": database,
        "search_weights": args.fields,
        "keep_editions": args.keep_editions,
    }
    return Lake(spark, args.lake, **layer_paths, **lake_options)


def _print_result(result: CommandResult) -> None:
    if isinstance(result, DataFrame):
        json_df = result.drop("request_id").select(
            to_json(struct("*"), {"ignoreNullFields": "false"})
        )
        for (line,) in json_df.toLocalIterator():
            print(line)
    elif result is not None:
        for line in result if isinstance(result, list) else [result]:
            print(json.dumps(line))


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("filmlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_results(spark):
        _print_result(args.handler(_open_lake(spark, args), args))
