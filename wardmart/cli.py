"""Command-line interface with one subcommand per warehouse operation."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardmart.plans.catalog import JOBS
from wardmart.prediction import stay_length
from wardmart.prediction.cases import build_stay_features
from wardmart.quality import integrity
from wardmart.quality.control_totals import compute_control_totals
from wardmart.reports import views
from wardmart.reports.catalog import REPORTS, YEARLY_REPORTS
from wardmart.reports.measures import MEASURES, aggregate_measures
from wardmart.session import session_builder
from wardmart.sources.extracts import Extract
from wardmart.sources.files import Folder
from wardmart.sources.schemas import DAILY_FEEDS, ENCOUNTER_DETAIL_TABLES
from wardmart.streaming.loads import stream_changes
from wardmart.streaming.readmissions import READMISSIONS, stream_encounters
from wardmart.streaming.revenue import REVENUE, stream_bills
from wardmart.warehouse import companions, loads, locators
from wardmart.warehouse.archive import archive_months
from wardmart.warehouse.compaction import compact
from wardmart.warehouse.delivery import Delivery
from wardmart.warehouse.dimension_loads import refresh_ages
from wardmart.warehouse.feeds import LOADED_FEEDS
from wardmart.warehouse.publishing import publish_views
from wardmart.warehouse.store import Batch, Warehouse

CommandResult = DataFrame | str
Command = Callable[[SparkSession, Namespace], CommandResult]

MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--source": {
        "required": True,
        "help": "folder with the source tables as <table>.parquet",
    },
    "--delivery": {
        "required": True,
        "help": "folder with the new rows of some source tables",
    },
    "--archive": {"required": True, "help": "folder of the archive"},
    "--into": {"required": True, "help": "folder for the stream's result and state"},
    "--label": {
        "required": True,
        "help": "name of the delivery in the list of batches",
    },
    "--namespace": {"required": True, "help": "database in Spark's catalog"},
    "--model": {
        "required": True,
        "help": "folder of the model, which is trained if it is not there",
    },
    "--patients": {"nargs": "*", "type": int, "default": [], "help": "patient ids"},
    "--encounters": {"nargs": "*", "type": int, "default": [], "help": "encounter ids"},
    "--day": {
        "required": True,
        "type": date.fromisoformat,
        "help": "extract date, YYYY-MM-DD",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "day for ages and forecasts; default today",
    },
    "--year": {
        "type": int,
        "default": date.today().year,
        "help": "default: the current year",
    },
    "--month": {"required": True, "type": int, "help": "1 to 12"},
    "--before": {
        "required": True,
        "type": int,
        "help": "first month that stays live, YYYYMM",
    },
    "--table": {"choices": DAILY_FEEDS, "default": "encounter_changes"},
    "--every": {
        "help": "keep running and look for files this often, such as '10 minutes'"
    },
    "--by": {
        "nargs": "*",
        "default": [],
        "help": "fact columns or dimension attributes",
    },
    "--measures": {"required": True, "nargs": "+", "choices": MEASURES},
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "report": {"choices": [*YEARLY_REPORTS, *REPORTS]},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name that the command 'jobs' lists",
    },
    "sql": {"help": "a query over any stored table and the three views"},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return decorator


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    """Open the warehouse, or exit if none exists, so a mistyped path is not treated as an empty warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.journal.latest().number:
        raise SystemExit(
            f"there is no warehouse in {args.warehouse}; install or load one first"
        )
    return warehouse


@_register_command("install", "--warehouse")
def _install(spark: SparkSession, args: Namespace) -> CommandResult:
    """Create the twelve tables with their unknown members, replacing any existing data."""
    return integrity.count_table_rows(loads.install(Warehouse(spark, args.warehouse)))


@_register_command("load", "--warehouse", "--source", "--as-of")
def _load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Rebuild the warehouse from a full extract."""
    snapshot = loads.full_load(
        Warehouse(spark, args.warehouse), Extract(spark, args.source), as_of=args.as_of
    )
    return integrity.count_table_rows(snapshot)


@_register_command("daily", "--warehouse", "--source", "--day")
def _run_daily_load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge one day's feeds; rerun to resume after an interruption or to load late-arriving data."""
    return _load_daily_feeds(spark, args, loads.daily_load)


@_register_command("nightly", "--warehouse", "--source", "--day")
def _run_nightly_load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge one day's feeds, update the aggregates, and reconcile with the source."""
    return _load_daily_feeds(spark, args, loads.nightly_run)


def _load_daily_feeds(
    spark: SparkSession, args: Namespace, load_fn: Callable[..., object]
) -> CommandResult:
    warehouse = _open_existing_warehouse(spark, args)
    previous_entry = warehouse.journal.latest()
    load_fn(warehouse, Extract(spark, args.source), args.day)
    if warehouse.journal.latest() == previous_entry:
        return f"Nothing new has been delivered for {args.day}"
    return (
        warehouse.snapshot()
        .read(LOADED_FEEDS)
        .where(f"etl_batch_id = {warehouse.journal.latest().batch_id}")
    )


@_register_command("deliver", "--warehouse", "--source", "--delivery", "--label")
def _merge_delivery(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge late-arriving bills, diagnoses or procedures, new codes, or updated specialties and departments."""
    source = Extract(spark, args.source).validated(*ENCOUNTER_DETAIL_TABLES)
    delivery_extract = Extract(spark, args.delivery)
    loads.load_delivery(
        _open_existing_warehouse(spark, args),
        Delivery(dict(delivery_extract.validated(*delivery_extract)), source),
        args.label,
    )
    return f"The delivery {args.label} is loaded"


@_register_command("stream", "--warehouse", "--source", "--table", "--every")
def _stream_changes(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load the change files that have arrived since the last run."""
    source = Extract(spark, args.source).validated(args.table, *ENCOUNTER_DETAIL_TABLES)
    warehouse = _open_existing_warehouse(spark, args)
    changes_df = source.stream(args.table)
    stream_changes(
        warehouse, changes_df, source, args.table, args.every
    ).awaitTermination()
    return f"All files of {args.table} are loaded"


@_register_command("watch-revenue", "--warehouse", "--source", "--into", "--every")
def _stream_revenue(spark: SparkSession, args: Namespace) -> CommandResult:
    """Incrementally update revenue by specialty and month from streamed bills for the warehouse's facts."""
    bills_df = Extract(spark, args.source).validated("billing").stream("billing")
    sink = Warehouse(spark, args.into)
    stream_bills(
        sink, bills_df, _open_existing_warehouse(spark, args).snapshot(), args.every
    ).awaitTermination()
    return sink.snapshot().read(REVENUE)


@_register_command("watch-readmissions", "--source", "--into", "--every")
def _stream_readmissions(spark: SparkSession, args: Namespace) -> CommandResult:
    """Incrementally update the readmissions table from streamed encounters."""
    encounters_df = (
        Extract(spark, args.source).validated("encounters").stream("encounters")
    )
    sink = Warehouse(spark, args.into)
    stream_encounters(sink, encounters_df, args.every).awaitTermination()
    return sink.snapshot().read(READMISSIONS)


@_register_command("keep-history", "--warehouse", "--source", "--day")
def _merge_scd2_history(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge one day's patient and provider changes into their SCD Type 2 history tables."""
    source = Extract(spark, args.source).validated(
        "patients", "providers", "provider_changes"
    )
    companions.merge_dimension_history(
        _open_existing_warehouse(spark, args), source, args.day
    )
    return f"The history includes the extract of {args.day}"


@_register_command("refresh-aggregates", "--warehouse")
def _refresh_aggregates(spark: SparkSession, args: Namespace) -> CommandResult:
    """Rebuild the diagnosis-procedure pairs, the diagnosis trend and the patient sketches."""
    companions.refresh_aggregates(_open_existing_warehouse(spark, args))
    return "The aggregates are refreshed"


@_register_command("refresh-summary", "--warehouse", "--year", "--month")
def _refresh_summary(spark: SparkSession, args: Namespace) -> CommandResult:
    """Recompute one month of the monthly summary from the fact table."""
    return loads.refresh_summary_month(
        _open_existing_warehouse(spark, args), args.year, args.month
    )


@_register_command("refresh-ages", "--warehouse", "--as-of")
def _refresh_ages(spark: SparkSession, args: Namespace) -> CommandResult:
    """Recompute patient ages and age bands."""
    as_of = args.as_of or date.today()
    _open_existing_warehouse(spark, args).run_batch(
        "ages", partial(refresh_ages, as_of=as_of)
    )
    return f"Ages are as of {as_of}"


@_register_command("archive", "--warehouse", "--archive", "--before")
def _archive(spark: SparkSession, args: Namespace) -> CommandResult:
    """Move old monthly partitions of the fact and bridge tables to an archive."""
    archive_months(_open_existing_warehouse(spark, args), args.archive, args.before)
    return f"The months before {args.before} are archived"


@_register_command("compact", "--warehouse")
def _compact(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compact the changes written by daily loads into fewer files."""
    warehouse = _open_existing_warehouse(spark, args)
    compact(warehouse)
    return f"The warehouse is compact; 'superseded' lists {len(warehouse.superseded_folders())} folders to remove"


@_register_command("publish", "--warehouse", "--namespace")
def _publish(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the tables and views as permanent catalog views, which later loads keep up to date."""
    publish_views(_open_existing_warehouse(spark, args), args.namespace)
    return spark.sql(f"SHOW VIEWS IN {args.namespace}").where("NOT isTemporary")


@_register_command("prepare-lookups", "--warehouse")
def _build_lookup_indexes(spark: SparkSession, args: Namespace) -> CommandResult:
    """Build lookup indexes of admission dates by patient and encounter, which later loads keep up to date."""
    _open_existing_warehouse(spark, args).run_batch("locators", locators.build_locators)
    return "The warehouse is ready for lookups"


@_register_command("lookup", "--warehouse", "--patients", "--encounters")
def _lookup(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch the fact rows for the given patients or encounters without scanning every partition."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    patient_facts_df = locators.find_facts(snapshot, locators.BY_PATIENT, args.patients)
    facts_df = patient_facts_df.union(
        locators.find_facts(snapshot, locators.BY_ENCOUNTER, args.encounters)
    )
    return facts_df.distinct().orderBy("source_patient_id", "encounter_sequence_number")


@_register_command("refresh-norms", "--warehouse")
def _refresh_baselines(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compute the expected duration and typical claim range for each encounter type."""
    return companions.refresh_norms(_open_existing_warehouse(spark, args)).read(
        companions.ENCOUNTER_TYPE_NORM_STATS
    )


@_register_command("forecast", "--warehouse", "--model", "--as-of")
def _forecast(spark: SparkSession, args: Namespace) -> CommandResult:
    """Predict and store each open stay's expected discharge and whether it is overdue."""

    def write_forecasts(batch: Batch) -> None:
        features_df = batch.scratch.stage(build_stay_features(batch))
        model = stay_length.load_or_train_model(features_df, Folder(spark, args.model))
        batch.replace(
            stay_length.FORECASTS,
            stay_length.forecast(model, features_df, args.as_of or batch.clock),
        )

    return (
        _open_existing_warehouse(spark, args)
        .run_batch("forecast", write_forecasts)
        .read(stay_length.FORECASTS)
    )


@_register_command("stats", "--warehouse")
def _show_row_counts(spark: SparkSession, args: Namespace) -> CommandResult:
    """Count the rows in each of the twelve tables."""
    return integrity.count_table_rows(_open_existing_warehouse(spark, args).snapshot())


@_register_command("verify", "--warehouse")
def _verify(spark: SparkSession, args: Namespace) -> CommandResult:
    """Check all keys and unknown members, then show the monthly control totals."""
    snapshot = _open_existing_warehouse(spark, args).snapshot().whole()
    integrity.verify_tables(snapshot)
    return compute_control_totals(snapshot).orderBy("month_key")


@_register_command("reconcile", "--warehouse", "--source")
def _reconcile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reconcile monthly volume and revenue against the full extract and the loaded daily feeds."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    return loads.reconcile_loaded(Extract(spark, args.source), snapshot).orderBy(
        "month_key"
    )


@_register_command("batches", "--warehouse")
def _list_batches(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the journal entries for all batch starts, completed steps and completions."""
    return "\n".join(
        f"{entry.batch_id:6d}  {entry.clock}  {entry.label}  {entry.status}  {list(entry.steps)}"
        for entry in _open_existing_warehouse(spark, args).journal.entries()
    )


@_register_command("superseded", "--warehouse")
def _list_superseded_folders(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the data folders that are no longer referenced by any table."""
    return "\n".join(_open_existing_warehouse(spark, args).superseded_folders())


@_register_command("report", "report", "--warehouse", "--year")
def _run_report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run one of the standard reports."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    if args.report in YEARLY_REPORTS:
        return YEARLY_REPORTS[args.report](snapshot, args.year)
    return REPORTS[args.report](snapshot)


@_register_command("metrics", "--warehouse", "--by", "--measures")
def _compute_metrics(spark: SparkSession, args: Namespace) -> CommandResult:
    """Compute standard measures grouped by the given attributes."""
    return aggregate_measures(
        _open_existing_warehouse(spark, args).snapshot(), args.by, args.measures
    )


@_register_command("sql", "sql", "--warehouse")
def _run_sql(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a Spark SQL query."""
    snapshot = _open_existing_warehouse(spark, args).snapshot()
    for table in snapshot.tables():
        snapshot.read(table).createOrReplaceTempView(table.name)
    views.register_views(snapshot)
    return spark.sql(args.sql)


@_register_command("jobs")
def _list_jobs(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the built-in jobs."""
    return "\n".join(
        f"{name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )


@_register_command("run", "job", "--source")
def _run(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a built-in job directly on an extract."""
    source = Extract(spark, args.source)
    source.validated(*source)
    return JOBS[args.job](spark, args.source)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wardmart", description="A hospital encounter warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, "--output"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A DataFrame result is written to ``--output`` if set; otherwise its first rows are shown."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardmart").setLevel(logging.INFO)
    result = args.run(
        SparkSession.getActiveSession() or session_builder().getOrCreate(), args
    )
    if isinstance(result, str):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
