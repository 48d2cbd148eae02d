"""Load, validate, maintain and publish a warehouse of daily equity prices."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell import schemas
from closebell.functions.dates import CALENDAR_START
from closebell.operators.upkeep import RETENTION_YEARS
from closebell.plans import (
    dimensions,
    facts,
    live_tables,
    maintenance,
    onboarding,
    publishing,
    quarantine,
    reclustering,
    repairs,
    runs,
    screening,
    sql_tables,
    statistics,
    summaries,
)
from closebell.queries.catalog import QUERIES
from closebell.reports.lookups import price_history
from closebell.session import build_session
from closebell.sources import csv_files
from closebell.sources.database import Database
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse
from closebell.streaming import bars, companies
from closebell.streaming.batches import read_landing, read_staged_landing

EXIT_FAILURE = 1

# Maps each stream name to its job function and input schema.
STREAMS = {
    "facts": (bars.ingest_bars, schemas.PRICE_LINES),
    "latest-bars": (bars.track_latest_bars, schemas.PRICE_LINES),
    "sector-daily": (bars.track_sector_daily, schemas.PRICE_LINES),
    "quality": (bars.count_quality, schemas.PRICE_LINES),
    "volume-alerts": (bars.raise_volume_alerts, schemas.PRICE_LINES),
    "company-versions": (companies.track_company_versions, schemas.COMPANY_LINES),
}

type Handler = Callable[[Store, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if a load or record was rejected, or if a check or summary refresh failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    return options.handler(Store(build_session(), options.store), options) or 0


def _rebuild(store: Store, options: argparse.Namespace) -> None:
    """Rebuild the warehouse from scratch using the vendor quote and profile feeds."""
    profiles_df = _read_parquet(store, options.profiles, schemas.PROFILE_FEED)
    runs.rebuild_warehouse(
        store, _read_quotes(store, options), profiles_df, options.as_of, options.run_id
    )


def _daily(store: Store, options: argparse.Namespace) -> None:
    """Stage new downloads, reload the fact table and refresh the summary tables."""
    runs.daily_refresh(
        store, _read_quotes(store, options), options.as_of, options.run_id
    )


def _validate_csv(store: Store, options: argparse.Namespace) -> int:
    """Validate CSV files and quarantine malformed records, without loading the warehouse."""
    read_csv = (
        csv_files.read_prices_csv
        if options.source == "prices"
        else csv_files.read_companies_csv
    )
    (report,) = screening.screen_files(store, read_csv(store.spark, options.files))
    return EXIT_FAILURE if report.records_quarantined else 0


def _load_companies(store: Store, options: argparse.Namespace) -> None:
    """Load company CSV files into the dimension tables, using the run date as the snapshot date."""
    companies_df = csv_files.read_companies_csv(store.spark, options.files)
    dimensions.load_dimensions(
        store, companies_df.withColumn("snapshot_date", F.lit(options.as_of))
    )


def _load_prices(store: Store, options: argparse.Namespace) -> int | None:
    """Load price CSV files into the fact table."""
    prices_df = csv_files.read_prices_csv(
        store.spark, options.files, multi_line=not options.splittable
    )
    if options.mode == "merge":
        facts.upsert_bars(store, prices_df)
    elif options.mode == "append":
        summaries.append_bars(store, prices_df)
    elif (
        facts.reload_facts(
            store, prices_df, options.as_of, options.mode == "all-or-nothing"
        ).status
        == "failed"
    ):
        return EXIT_FAILURE


def _onboard_companies(store: Store, options: argparse.Namespace) -> None:
    """Add companies for unknown symbols and backfill their previously skipped bars."""
    prices_df = csv_files.read_prices_csv(store.spark, options.prices)
    companies_df = csv_files.read_companies_csv(store.spark, options.companies)
    onboarding.onboard_new_symbols(
        store, prices_df, companies_df.withColumn("snapshot_date", F.lit(options.as_of))
    ).show()


def _retry_quarantined(store: Store, options: argparse.Namespace) -> None:
    """Load quarantined price records that are now loadable and mark them as resolved."""
    for table in (schemas.QUARANTINE_ARCHIVE, schemas.QUARANTINE):
        quarantine.retry_quarantine(store, options.as_of, table)


def _resolve_unloadable_records(store: Store, options: argparse.Namespace) -> None:
    """Mark permanently unloadable quarantined price records as resolved once past the grace period."""
    for table in (schemas.QUARANTINE_ARCHIVE, schemas.QUARANTINE):
        quarantine.write_off_quarantine(store, options.as_of, options.grace_days, table)


def _repair_malformed_records(store: Store, options: argparse.Namespace) -> None:
    """Backfill missing facts from malformed price records whose values can be recovered unambiguously."""
    repairs.repair_records(store, options.as_of, options.retain_years)


def _show_history(store: Store, options: argparse.Namespace) -> None:
    """Show a symbol's price history up to the run date."""
    price_history(
        Warehouse.of(store), options.symbol, options.since, options.as_of
    ).show(options.rows)


def _reclassify(store: Store, options: argparse.Namespace) -> None:
    """Apply effective-dated industry changes as new stock dimension versions."""
    dimensions.apply_industry_changes(
        store, _read_parquet(store, options.changes, schemas.INDUSTRY_CHANGES)
    )


def _rekey_facts(store: Store, options: argparse.Namespace) -> None:
    """Rekey fact rows to the current dimension version of their symbol."""
    facts.rekey_facts(store)


def _run_stream(store: Store, options: argparse.Namespace) -> None:
    """Process the files that have landed since the last run, then stop."""
    job, schema = STREAMS[options.job]
    if options.format == "staged":
        job(
            store,
            read_staged_landing(
                store.spark, options.landing, schema, options.files_per_batch
            ),
        )
    else:
        job(
            store,
            read_landing(
                store.spark,
                options.landing,
                schema,
                options.format,
                options.files_per_batch,
            ),
        )


def _merge_deltas(store: Store, options: argparse.Namespace) -> None:
    """Merge the deltas appended by streaming jobs into their base tables."""
    live_tables.compact_deltas(store)


def _refresh_summaries(store: Store, options: argparse.Namespace) -> int:
    """Recompute the three summary tables."""
    return (
        0
        if all(status.populated for status in summaries.refresh_summaries(store))
        else EXIT_FAILURE
    )


def _run_quality_checks(store: Store, options: argparse.Namespace) -> int:
    """Run the data quality checks."""
    report_df = runs.verify(Warehouse.of(store), options.as_of, options.strict)
    report_df.show(100, truncate=False)
    return 0 if report_df.filter("not passed").isEmpty() else EXIT_FAILURE


def _maintain(store: Store, options: argparse.Namespace) -> int:
    """Report storage usage and duplicates, compact files and refresh summaries. Deletes facts only with --clean."""
    report = maintenance.run_maintenance(
        store,
        options.as_of,
        options.clean,
        options.retain_years,
        options.skip_compaction,
        options.skip_summaries,
    )
    return (
        EXIT_FAILURE
        if any(status.startswith("failed") for status in report.steps.values())
        else 0
    )


def _update_column_stats(store: Store, options: argparse.Namespace) -> None:
    """Refresh column statistics and show the columns whose value range or null ratio has increased."""
    drift_df = statistics.refresh_statistics(store).filter(
        "range_widened or more_nulls"
    )
    drift_df.orderBy("table_name", "column_name").show(100, truncate=False)


def _cluster(store: Store, options: argparse.Namespace) -> None:
    """Cluster the fact table to speed up filters on date, high volume, stock, sector, tier or country."""
    maintenance.cluster_facts(store)


def _recluster(store: Store, options: argparse.Namespace) -> None:
    """Show the clustering drift caused by appends for each year of facts, and recluster the worst years."""
    reclustering.compute_layout_drift(store).orderBy("year").show()
    if not options.dry_run:
        reclustering.recluster_facts(store, options.max_stray_share)


def _list_superseded_dirs(store: Store, options: argparse.Namespace) -> None:
    """List the directories that the latest store state no longer references."""
    for directory in store.superseded_folders():
        print(directory)


def _publish(store: Store, options: argparse.Namespace) -> None:
    """Publish the dashboard's JSON documents, the analytical reports, or the star schema as SQL tables."""
    filters = (options.start, options.end, options.sector)
    match options.output:
        case "dashboard":
            publishing.publish_dashboard(store, options.as_of, *filters)
        case "charts":
            publishing.publish_charts(store, options.as_of)
        case "insights":
            publishing.publish_insights(store, *filters)
        case "reports":
            publishing.publish_reports(store)
        case "tables":
            sql_tables.publish_sql_tables(store, options.database)


def _export(store: Store, options: argparse.Namespace) -> None:
    """Copy the star schema to the database named by spark.closebell.jdbc.url."""
    publishing.export_to_database(
        Warehouse.of(store), Database.from_settings(store.spark)
    )


def _run_query(store: Store, options: argparse.Namespace) -> None:
    """Run a named query and show the result. Queries that modify tables run against a copy."""
    query = QUERIES[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    query(store.spark, store.root, **query_kwargs).show(options.rows, truncate=False)


def _sql(store: Store, options: argparse.Namespace) -> None:
    """Run a SQL statement against the stored tables and show the result."""
    Warehouse.of(store).create_views()
    for name, read_view in live_tables.VIEWS.items():
        read_view(store).createOrReplaceTempView(name)
    if options.statistics:
        sql_tables.publish_sql_tables(store)
    store.spark.sql(options.statement).show(options.rows, truncate=False)


def _read_quotes(store: Store, options: argparse.Namespace) -> DataFrame:
    if options.wide:
        return store.spark.read.option("mergeSchema", True).parquet(options.quotes)
    return _read_parquet(store, options.quotes, schemas.QUOTE_FEED)


def _read_parquet(store: Store, path: str, schema: schemas.TableSchema) -> DataFrame:
    return store.spark.read.schema(schema.ddl).parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Handler) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("store", help="the folder of the warehouse")
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="the run date (default: today)",
        )
        return subparser.add_argument

    for name, handler in (("rebuild", _rebuild), ("daily", _daily)):
        add_arg = add_command(name, handler)
        add_arg("--quotes", required=True, help="Parquet files of quote downloads")
        add_arg(
            "--wide",
            action="store_true",
            help="the downloads have a column of quotes for each ticker",
        )
        add_arg(
            "--run-id",
            help="a run with the same id resumes the earlier one (default: from the date and the feeds)",
        )
        if handler is _rebuild:
            add_arg(
                "--profiles", required=True, help="Parquet files of profile replies"
            )

    add_arg = add_command("screen", _validate_csv)
    add_arg("source", choices=tuple(screening.SOURCE_NAMES.values()))
    add_arg("files")

    add_command("load-companies", _load_companies)("files")

    add_arg = add_command("load-prices", _load_prices)
    add_arg("files")
    add_arg(
        "--mode",
        choices=("reload", "all-or-nothing", "merge", "append"),
        default="reload",
    )
    add_arg(
        "--splittable",
        action="store_true",
        help="no cell holds a line break, so large files can be read in parts",
    )

    add_arg = add_command("onboard", _onboard_companies)
    add_arg("--prices", required=True, help="price CSV files")
    add_arg("--companies", required=True, help="company CSV files")

    add_command("retry", _retry_quarantined)
    add_command("write-off", _resolve_unloadable_records)(
        "--grace-days", type=int, default=quarantine.GRACE_DAYS
    )
    add_command("repair", _repair_malformed_records)(
        "--retain-years", type=int, default=RETENTION_YEARS
    )

    add_arg = add_command("history", _show_history)
    add_arg("symbol")
    add_arg("--since", type=date.fromisoformat, default=CALENDAR_START)
    add_arg("--rows", type=int, default=50, help="how many rows to show")

    add_command("reclassify", _reclassify)(
        "changes", help="Parquet files of change requests"
    )
    add_command("rekey", _rekey_facts)

    add_arg = add_command("stream", _run_stream)
    add_arg("job", choices=STREAMS)
    add_arg("landing", help="the folder that files land in")
    add_arg(
        "--format",
        choices=("staged", "csv", "parquet"),
        default="staged",
        help="staged CSV files as they are, or files whose lines already carry a number and a time of arrival",
    )
    add_arg("--files-per-batch", type=int)

    add_command("fold", _merge_deltas)
    add_command("refresh", _refresh_summaries)
    add_command("verify", _run_quality_checks)(
        "--strict", action="store_true", help="add six stricter checks"
    )

    add_arg = add_command("maintain", _maintain)
    add_arg("--clean", action="store_true", help="delete expired and duplicate facts")
    add_arg("--retain-years", type=int, default=RETENTION_YEARS)
    add_arg("--skip-compaction", action="store_true")
    add_arg("--skip-summaries", action="store_true")

    add_command("analyse", _update_column_stats)
    add_command("cluster", _cluster)
    add_command("superseded", _list_superseded_dirs)

    add_arg = add_command("recluster", _recluster)
    add_arg("--max-stray-share", type=float, default=reclustering.MAX_STRAY_SHARE)
    add_arg("--dry-run", action="store_true", help="only show the drift")

    add_arg = add_command("publish", _publish)
    add_arg("output", choices=("dashboard", "charts", "insights", "reports", "tables"))
    add_arg("--start", type=int, help="the first year of the filtered datasets")
    add_arg("--end", type=int, help="their last year")
    add_arg("--sector")
    add_arg(
        "--database",
        help="the catalog database of the tables (default: named after the store)",
    )

    add_command("export", _export)

    add_arg = add_command("query", _run_query)
    add_arg("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    add_arg("--rows", type=int, default=50, help="how many rows to show")

    add_arg = add_command("sql", _sql)
    add_arg("statement")
    add_arg(
        "--statistics",
        action="store_true",
        help="publish the star schema as analysed tables first, and plan by cost",
    )
    add_arg("--rows", type=int, default=50, help="how many rows to show")
    return parser
