"""The command line: `python -m stopboard --root FOLDER COMMAND ...`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stopboard.learning import outlook, training
from stopboard.monitoring import history
from stopboard.plans import ingest, layers, project
from stopboard.session import build_session
from stopboard.sources import landed, service
from stopboard.sources.departure_feed import departure_fault
from stopboard.storage import maintenance, merge
from stopboard.storage.store import LAYERS, MART, STAGING, WAREHOUSE, Store
from stopboard.streaming import departures, requests, runner, windows
from stopboard.streaming.landing import Landing
from stopboard.warehouse.departures import HAS_INGEST_METADATA, get_latest_sightings

_MAX_DISPLAY_ROWS = 50
_BYTES_PER_BATCH = 64 * 2**30
_STREAMING_SINK_TABLES = (
    (MART, windows.CLOSED_HOURS_TABLE),
    (WAREHOUSE, windows.LATE_ROWS_TABLE),
    (WAREHOUSE, requests.OUTCOMES_TABLE),
    (WAREHOUSE, departures.OBSERVATIONS_TABLE),
    (WAREHOUSE, departures.RECOVERIES_TABLE),
)


def _build_feed(options: argparse.Namespace) -> ingest.Feed:
    open_paths = [tuple(path.split(".")) for path in options.open]
    record_fault = departure_fault if options.quarantine else None
    return replace(
        project.feed_for_table(options.table),
        record_fault=record_fault,
        open_paths=open_paths,
    )


def _read_table_or_empty(store: Store, name: str, like: str | None = None) -> DataFrame:
    table = store.table(STAGING, name)
    return (
        table.read()
        if table.exists()
        else store.spark.createDataFrame([], landed.TABLE_SCHEMAS[like or name])
    )


def _read_notices(store: Store, options: argparse.Namespace) -> DataFrame:
    return _read_table_or_empty(
        store,
        project.notices_table_name(_build_feed(options)),
        like=project.notices_table_name(),
    )


def _show_load_report(report: DataFrame) -> int:
    failures_first = report.orderBy("outcome", "load_id")
    failures_first.select(
        "load_id", "outcome", "cause", "n_responses", "n_bad", "row_counts"
    ).show(_MAX_DISPLAY_ROWS, False)
    return 0 if report.where("outcome = 'failed'").isEmpty() else 1


def fetch(store: Store, options: argparse.Namespace) -> int:
    """Ask the service for the board of each site, and append the departures as one load."""
    landing = store.table(STAGING, "responses")
    source = service.live_source(
        landing,
        options.base_url,
        template=options.template,
        parallelism=options.parallelism,
    )
    return _show_load_report(
        ingest.ingest(
            store,
            service.create_load_requests(store.spark, options.sites),
            source,
            _build_feed(options),
        )
    )


def load(store: Store, options: argparse.Namespace) -> int:
    """Ingest responses that were fetched earlier. Loads that the ledger knows are skipped."""
    responses = store.spark.read.schema(landed.TABLE_SCHEMAS["site_responses"]).parquet(
        options.responses
    )
    return _show_load_report(
        ingest.ingest_responses(store, responses, _build_feed(options))
    )


def stream(store: Store, options: argparse.Namespace) -> int:
    """Append the departures of the response files that have landed since the last run."""
    responses = Landing(
        store.spark, options.landing, landed.TABLE_SCHEMAS["site_responses"]
    ).stream(_BYTES_PER_BATCH)
    runner.await_termination(
        ingest.ingest_stream(store, responses, _build_feed(options), options.every)
    )
    return 0


def live(store: Store, options: argparse.Namespace) -> int:
    """Bring the live tables up to date from the files of raw rows that have landed since the last run."""
    raw = Landing(
        store.spark, options.landing, landed.TABLE_SCHEMAS["departures_raw"]
    ).stream(_BYTES_PER_BATCH)
    trackers = (
        departures.track_latest,
        departures.track_observations,
        partial(
            departures.track_alerts,
            sites=_read_table_or_empty(store, project.SITES_TABLE),
        ),
        windows.track_delay_windows,
        windows.track_closed_hours,
        windows.track_polling_sessions,
    )
    runner.await_termination(
        track(store, raw, every=options.every) for track in trackers
    )
    return 0


def backfill(store: Store, options: argparse.Namespace) -> int:
    """Append extracted records from the JSON-lines files that are new, and quarantine the unreadable lines."""
    report = ingest.ingest_files(store, options.folder, _build_feed(options))
    report.select("file_name", "n_bad", "row_counts").orderBy("file_name").show(
        _MAX_DISPLAY_ROWS, False
    )
    return 0


def adopt(store: Store, options: argparse.Namespace) -> int:
    """Take over a raw history that was stored elsewhere, with its notices and its ledger."""
    project.import_history(store, options.folder, _build_feed(options))
    return 0


def sites(store: Store, options: argparse.Namespace) -> int:
    """Replace the site catalogue, which gives the reports their names and areas."""
    catalogue = store.spark.read.schema(landed.TABLE_SCHEMAS["transit_sites"]).parquet(
        options.catalogue
    )
    store.save(STAGING, project.SITES_TABLE, catalogue)
    return 0


def build(store: Store, options: argparse.Namespace) -> int:
    """Build the staging views, the warehouse and the marts."""
    core = project.core_models(_build_feed(options))
    reports = (
        project.report_models(store, _build_feed(options)) if options.reports else []
    )
    network = project.NETWORK_MODELS if options.network else []
    print("built", ", ".join(layers.build_layers(store, [*core, *reports, *network])))
    return 0


def learn(store: Store, options: argparse.Namespace) -> int:
    """Train the delay forecast, the cancellation risk and the site clusters on the finished loads."""
    raw = ingest.read_committed_rows(store, _build_feed(options)).where(
        HAS_INGEST_METADATA
    )
    pairs = outlook.build_train_test_split(raw, _read_notices(store, options))
    training.train_delay_forecast(store, pairs)
    training.train_cancellation_risk(store, pairs)
    training.train_site_clusters(
        store, get_latest_sightings(raw, "scheduled", "expected")
    )
    return 0


def test(store: Store, options: argparse.Namespace) -> int:
    """Run the data tests on the raw tables, and store the failing rows."""
    raw = store.read(STAGING, options.table)
    ledger = store.read(STAGING, _build_feed(options).ledger)
    notices = _read_notices(store, options)
    found = history.quality_failures(
        raw, notices, ledger, _read_table_or_empty(store, project.SITES_TABLE)
    )
    failures = store.save(STAGING, "quality_failures", found)
    history.summarize_quality_tests(failures, raw, notices).orderBy("test_name").show(
        truncate=False
    )
    return 0 if failures.isEmpty() else 1


def tidy(store: Store, options: argparse.Namespace) -> int:
    """Purge unfinished loads, fold and compact small files, and print the folders that are no longer in use."""
    if tables := store.family(STAGING, options.table):
        ledger = store.table(STAGING, _build_feed(options).ledger)
        ledger.replace(ledger.read().orderBy("load_id"))
        maintenance.purge_uncommitted(tables, ledger.read())
    merge.compact_merge_logs(store)
    for table in [
        *tables.values(),
        *(store.table(*name) for name in _STREAMING_SINK_TABLES),
    ]:
        if table.exists():
            maintenance.compact(table)
    for table in store.tables():
        for folder in table.unused_folders():
            print(folder)
    return 0


def show(store: Store, options: argparse.Namespace) -> int:
    """Print the first rows of a table."""
    table = store.table(options.layer, options.name)
    if not table.exists():
        raise SystemExit(
            f"there is no {table.name}; the tables are: {', '.join(store.table_names(options.layer))}"
        )
    table.read().show(_MAX_DISPLAY_ROWS, False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stopboard", description="Ingest departure boards and build analytics tables."
    )
    parser.add_argument(
        "--root", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--prefix", default="", help="put in front of the three schema names"
    )
    parser.set_defaults(quarantine=False, open=[])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    table = {
        "default": project.FEED.table,
        "help": "the raw table (default: %(default)s)",
    }
    open_path = {
        "action": "append",
        "default": [],
        "metavar": "KEY.KEY",
        "help": "store this object in one column",
    }

    def command(
        run: Callable[[Store, argparse.Namespace], int],
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(command=run)
        if run not in (live, sites, show):
            subparser.add_argument("--table", **table)
        if run in (fetch, load, stream, backfill):
            subparser.add_argument("--open", **open_path)
        return subparser.add_argument

    every = {"help": "keep running, and look for files this often, such as '1 minute'"}
    quarantine = {
        "action": "store_true",
        "help": "set bad items aside instead of failing the load",
    }

    argument = command(fetch)
    argument("base_url", help="the address of the service, up to the path template")
    argument("sites", nargs="+", type=int, help="the site ids to ask for")
    argument("--template", default=service.PATH_TEMPLATE, help="default: %(default)s")
    argument("--parallelism", type=int, help="the most calls under way at once")
    argument("--quarantine", **quarantine)

    argument = command(load)
    argument("responses", help="a Parquet file or folder of responses")
    argument("--quarantine", **quarantine)

    argument = command(stream)
    argument("landing", help="the folder in which Parquet files of responses land")
    argument("--every", **every)

    argument = command(live)
    argument("landing", help="the folder in which Parquet files of raw rows land")
    argument("--every", **every)

    argument = command(backfill)
    argument(
        "folder", help="holds JSON-lines files in subfolders extract_date=YYYY-MM-DD"
    )

    argument = command(adopt)
    argument(
        "folder", help="holds departures_raw, departures_raw__notices and load_ledger"
    )

    argument = command(sites)
    argument("catalogue", help="a Parquet file or folder of sites")

    argument = command(build)
    argument(
        "--reports",
        action="store_true",
        help="also build the histories, dimensions and reports",
    )
    argument("--network", action="store_true", help="also build the network analyses")

    command(learn)
    command(test)
    command(tidy)

    argument = command(show)
    argument("layer", choices=LAYERS)
    argument("name")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command. The exit status is 1 if a load or a data test failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stopboard").setLevel(logging.INFO)
    return options.command(
        Store(spark or build_session(), options.root, options.prefix), options
    )
