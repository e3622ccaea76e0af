"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame

from civitally import schemas
from civitally.operators.requests import parse_requests
from civitally.operators.series import distinct_days
from civitally.plans import (
    csv_loads,
    deliveries,
    end_to_end,
    forecasting,
    handover,
    maintenance,
    nightly,
    rebuilds,
    reports,
    service_loads,
    star_schema,
    training,
)
from civitally.queries.catalog import all_queries
from civitally.session import build_session
from civitally.sources.csv_export import read_export_records
from civitally.sources.service import Endpoint, LiveService
from civitally.sources.shards import DEFAULT_SHARDS
from civitally.storage import tables
from civitally.storage.scratch import materialize
from civitally.storage.warehouse import BASE_LOAD, Warehouse
from civitally.streaming import follow_ups, loads, monitors, scoring
from civitally.streaming.runner import FileStreamSource

Job = Callable[[Warehouse, argparse.Namespace], object]

_MODELS = {
    "borough-trends": forecasting.forecast_boroughs,
    "designs": forecasting.select_models,
    "yearly-outlook": forecasting.run_yearly_outlook,
    "rolling-backtest": forecasting.run_rolling_backtest,
    "calibrated": forecasting.run_calibrated_forecast,
    "reconciled": forecasting.run_reconciled_forecast,
    "next-day": forecasting.train_next_day_model,
    "response-time": training.train_response_time_model,
    "late-risk": training.train_late_risk_model,
    "borough-borders": training.train_borough_model,
    "zones": training.build_service_zones,
    "address-sketches": training.build_address_sketches,
    "key-filter": training.build_key_filter,
}


def _monitor_feed_health(warehouse: Warehouse, inbox: FileStreamSource) -> None:
    monitors.stream_feed_health(
        warehouse, inbox, warehouse.read_load(tables.REQUESTS, BASE_LOAD)
    )


_STREAMS = {
    "marts": loads.stream_marts,
    "service-pages": loads.stream_service_pages,
    "current-state": loads.stream_current_state,
    "sliding-demand": monitors.stream_sliding_demand,
    "feed-health": _monitor_feed_health,
    "address-bursts": monitors.stream_address_bursts,
    "closure-pairs": follow_ups.stream_closure_pairs,
    "overdue-alerts": follow_ups.stream_overdue_alerts,
    "filing-scores": scoring.stream_filing_scores,
}

_A_DAY = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}

_ARGUMENTS = {
    "folder": {"help": "folder of input files"},
    "parts": {"help": "new folder for the parts"},
    "delivered": {**_A_DAY, "help": "the date on which the delivery arrived"},
    "url": {"help": "address of the JSON service"},
    "model": {"choices": list(_MODELS)},
    "reports": {
        "choices": list(reports.REPORTS),
        "nargs": "+",
        "metavar": "REPORT",
        "help": "any of: %(choices)s",
    },
    "statement": {
        "help": "Spark SQL, naming tables like civitally_marts.borough_metrics"
    },
    "--output": {"help": "new folder to write the whole result to, as Parquet"},
    "--into": {
        "choices": list(_STREAMS),
        "default": "marts",
        "help": "what to keep current",
    },
    "--strict": {
        "action": "store_true",
        "help": "take one row per key, and none without a key",
    },
    "--every": {"metavar": "INTERVAL", "help": "keep watching, e.g. every '5 minutes'"},
    "--day": {**_A_DAY, "help": "default: yesterday"},
    "--first": {**_A_DAY, "help": "default: the last day"},
    "--last": {**_A_DAY, "help": "default: yesterday"},
    "--page-size": {"type": int, "default": Endpoint.page_size},
    "--max-pages": {"type": int, "help": "stop after so many pages of a day"},
}
_FETCHING = ("url", "--first", "--last", "--page-size")


def _get_date_range(options: argparse.Namespace) -> list[dt.date]:
    end_date = options.last or nightly.yesterday()
    return nightly.days_between(options.first or end_date, end_date)


def _build_service(warehouse: Warehouse, options: argparse.Namespace) -> LiveService:
    endpoint = Endpoint(
        options.url, options.page_size, max_pages=vars(options).get("max_pages")
    )
    return LiveService(warehouse.spark, endpoint)


def _raise_for_failed_days(days: Collection[dt.date]) -> None:
    """Exit with an error if any days could not be fetched, so the scheduler sees the failure."""
    if days:
        raise SystemExit(
            f"Could not fetch {', '.join(map(str, days))}; the other days are stored"
        )


def _build_from_service(warehouse: Warehouse, options: argparse.Namespace) -> None:
    service = _build_service(warehouse, options)
    _raise_for_failed_days(
        end_to_end.build_from_service(warehouse, service, _get_date_range(options))
    )


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    report = service_loads.ingest_days(
        warehouse, _build_service(warehouse, options), _get_date_range(options)
    )
    _raise_for_failed_days(
        distinct_days(report.filter("failed_fetches > 0"), "request_date")
    )


def _land(warehouse: Warehouse, options: argparse.Namespace) -> None:
    report = service_loads.land_days(
        warehouse, _build_service(warehouse, options), _get_date_range(options)
    )
    _raise_for_failed_days(
        distinct_days(report.filter("rejected_pages > 0"), "request_date")
    )


def _train(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _MODELS[options.model](
        warehouse, parse_requests(warehouse.read(tables.RAW_REQUESTS))
    )


def _run_handover(warehouse: Warehouse, options: argparse.Namespace) -> None:
    handover.hand_over(
        warehouse,
        options.folder,
        _build_service(warehouse, options),
        _get_date_range(options),
    )
    _raise_for_failed_days(
        sorted(service_loads.unfetched_days(warehouse, _get_date_range(options)))
    )


def _run_sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame | None:
    end_to_end.register_tables(warehouse)
    result = warehouse.spark.sql(options.statement)
    return result.write.parquet(options.output) if options.output else result


def _make_table_job(
    job: Callable[[Warehouse, DataFrame], DataFrame], table: tables.Table
) -> Job:
    return lambda warehouse, _: job(warehouse, warehouse.read(table))


def _make_job_with_options(job: Callable, *names: str) -> Job:
    return lambda warehouse, options: job(
        warehouse, *[getattr(options, name) for name in names]
    )


def _check_export(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    records = read_export_records(warehouse.spark, options.folder)
    return csv_loads.quarantine_export(warehouse, materialize(records))


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    _STREAMS[options.into](
        warehouse, FileStreamSource(options.folder, check_every=options.every)
    )


def _nightly(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Run the nightly loads. In a service-fed warehouse, a day stays pending until fetched."""
    days = _get_date_range(options)
    is_fed_by_service = warehouse.has(service_loads.INGEST_REPORT)
    incomplete_days = (
        service_loads.unfetched_days(warehouse, days) if is_fed_by_service else ()
    )
    nightly.run_nightly_loads(warehouse, days, incomplete=incomplete_days)


def _reload(warehouse: Warehouse, options: argparse.Namespace) -> None:
    nightly.daily_etl(warehouse, options.day, strict=options.strict)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    for name in options.reports:
        reports.publish_report(warehouse, name)


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    maintenance.compact_raw(warehouse)
    maintenance.compact_requests(warehouse)


def _make_deliveries_job(job: Callable[..., DataFrame], *names: str) -> Job:
    def run(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
        reader = warehouse.spark.read.schema(schemas.RAW_ARRIVALS)
        extra_args = [getattr(options, name) for name in names]
        return job(warehouse, reader.parquet(options.folder), *extra_args)

    return run


def _reconcile(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    end = options.last or nightly.yesterday()
    return maintenance.reconcile_with_export(
        warehouse, options.folder, options.first or end, end
    )


# Each entry is (subcommand name, help text, arguments, job function).
_JOBS: list[tuple[str, str, Sequence[str], Job]] = [
    (
        "from-export",
        "set up the whole warehouse from export files",
        ["folder"],
        _make_job_with_options(end_to_end.build_from_export, "folder"),
    ),
    (
        "from-service",
        "fetch, load and publish days from the service",
        _FETCHING,
        _build_from_service,
    ),
    (
        "hand-over",
        "start from export files if need be, then run nights from the service",
        ["folder", *_FETCHING],
        _run_handover,
    ),
    (
        "land-export",
        "cut export files into parts and land those as JSON payloads",
        ["folder", "parts"],
        _make_job_with_options(csv_loads.split_and_land, "folder", "parts"),
    ),
    (
        "load-export",
        "start the raw table afresh from export files",
        ["folder"],
        _make_job_with_options(csv_loads.load_export, "folder"),
    ),
    (
        "check-export",
        "quarantine an export's corrupt records",
        ["folder"],
        _check_export,
    ),
    (
        "land-chunks",
        "land a folder of CSV files as JSON payloads",
        ["folder"],
        _make_job_with_options(csv_loads.land_chunks, "folder"),
    ),
    ("ingest", "append days from the service to the raw table", _FETCHING, _ingest),
    (
        "land",
        "land days from the service as JSON payloads",
        [*_FETCHING, "--max-pages"],
        _land,
    ),
    (
        "replay",
        "rewrite landed payloads as raw rows",
        [],
        _make_job_with_options(service_loads.replay_landing),
    ),
    (
        "backfill",
        "rebuild the typed table",
        [],
        _make_job_with_options(rebuilds.backfill_requests),
    ),
    (
        "marts",
        "rebuild both marts and their views",
        [],
        _make_job_with_options(rebuilds.rebuild_marts),
    ),
    (
        "nightly",
        "load and refresh the days that are not done yet",
        ["--first", "--last"],
        _nightly,
    ),
    ("reload", "load and refresh one day again", ["--day", "--strict"], _reload),
    (
        "sweep",
        "load the requests that came too late for their night",
        [],
        _make_job_with_options(nightly.sweep),
    ),
    (
        "refresh",
        "recompute one day in the marts",
        ["--day"],
        _make_job_with_options(nightly.refresh_day, "day"),
    ),
    (
        "stream",
        "take in newly delivered files",
        ["folder", "--into", "--every"],
        _stream,
    ),
    (
        "restate",
        "merge delivered files and correct the marts",
        ["folder"],
        _make_deliveries_job(maintenance.restate_marts),
    ),
    (
        "publish",
        "check delivered files night by night, and load the sound deliveries",
        ["folder"],
        _make_deliveries_job(deliveries.publish_deliveries),
    ),
    (
        "withdraw",
        "undo one of the deliveries that were merged from a folder",
        ["folder", "delivered"],
        _make_deliveries_job(deliveries.withdraw_delivery, "delivered"),
    ),
    (
        "star",
        "publish the typed table as facts and dimensions",
        [],
        _make_table_job(star_schema.build_star, tables.REQUESTS),
    ),
    (
        "extend-star",
        "add the new requests in delivered files to the facts",
        ["folder"],
        _make_deliveries_job(star_schema.extend_star),
    ),
    (
        "recover-keys",
        "link raw rows without a usable key to their requests",
        [],
        _make_table_job(maintenance.recover_keyless_rows, tables.RAW_REQUESTS),
    ),
    (
        "status-history",
        "store the successive statuses of the requests in delivered files",
        ["folder"],
        _make_deliveries_job(maintenance.build_status_history),
    ),
    (
        "reconcile",
        "compare the raw table with a fresh export of some days",
        ["folder", "--first", "--last"],
        _reconcile,
    ),
    (
        "deduplicate",
        "store one row per request",
        [],
        _make_job_with_options(maintenance.deduplicate_history),
    ),
    (
        "audit",
        "find and mark the days whose marts are stale",
        [],
        _make_job_with_options(maintenance.audit_marts),
    ),
    (
        "compact",
        "fold appends into the months of the raw and typed tables",
        [],
        _compact,
    ),
    ("report", "publish reports as tables of the reports layer", ["reports"], _report),
    (
        "track",
        "record how the published forecast did",
        [],
        _make_job_with_options(forecasting.check_forecast),
    ),
    (
        "forecast",
        "refit and publish the 14-day forecast",
        [],
        _make_job_with_options(forecasting.run_forecast),
    ),
    (
        "backtest",
        "score the forecast on the last 60 days",
        [],
        _make_job_with_options(forecasting.run_backtest),
    ),
    ("train", "fit and store one of the other models or summaries", ["model"], _train),
    (
        "sql",
        "run a statement on the warehouse's tables and views",
        ["statement", "--output"],
        _run_sql,
    ),
]


def _run_job(options: argparse.Namespace) -> object:
    return options.job(
        Warehouse(build_session(), options.warehouse, options.name), options
    )


def _shard(options: argparse.Namespace) -> DataFrame:
    records = materialize(read_export_records(build_session(), options.folder))
    return csv_loads.shard_export(records, options.output, options.shards, options.gzip)


def _query(options: argparse.Namespace) -> DataFrame | None:
    result = all_queries()[options.query].run(build_session(), options.data)
    return result.write.parquet(options.output) if options.output else result


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name}: {query.summary}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="civitally", description="Service request analytics"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, summary, arguments, job in _JOBS:
        command = commands.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
        command.add_argument(
            "--warehouse", required=True, help="root folder of the tables"
        )
        command.add_argument(
            "--name", default="civitally", help="prefix of the catalog databases"
        )
        command.set_defaults(action=_run_job, job=job)

    shard_parser = commands.add_parser(
        "shard", help="cut export files into shards with headers"
    )
    shard_parser.add_argument("folder", **_ARGUMENTS["folder"])
    shard_parser.add_argument("output", help="folder for the shards")
    shard_parser.add_argument("--shards", type=int, default=DEFAULT_SHARDS)
    shard_parser.add_argument("--gzip", action="store_true")
    shard_parser.set_defaults(action=_shard)

    query_parser = commands.add_parser(
        "query", help="run a named query on a data folder"
    )
    query_parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    query_parser.add_argument("data", help="folder of the six input tables")
    query_parser.add_argument("--output", **_ARGUMENTS["--output"])
    query_parser.set_defaults(action=_query)

    commands.add_parser("list", help="list the named queries").set_defaults(
        action=_list_queries
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show the first rows of any result DataFrame. Jobs log their reports."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("civitally").setLevel(logging.INFO)
    result = options.action(options)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
