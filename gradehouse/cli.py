"""Load academic transcripts into a warehouse and report on it."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gradehouse.jobs import DATA_FOLDER_JOBS, WAREHOUSE_ANALYSES
from gradehouse.plans.adopt import adopt_warehouse
from gradehouse.plans.announce import announce
from gradehouse.plans.copies import DatabaseCopy, FolderCopy, sync_copy
from gradehouse.plans.corrections import apply_corrections
from gradehouse.plans.erasure import erase_students
from gradehouse.plans.feed import CHANGE_FEED
from gradehouse.plans.imports import import_report, import_warehouse
from gradehouse.plans.intake import batch_of_files
from gradehouse.plans.load import load_folder
from gradehouse.plans.publish import publish
from gradehouse.plans.summaries import refresh_summaries, update_summaries
from gradehouse.quality.audit import audit_warehouse, declared_constraints
from gradehouse.reports.catalogue import write_reports
from gradehouse.reports.records import student_records
from gradehouse.schema import METADATA_TABLES, STAR_TABLES
from gradehouse.session import build_session
from gradehouse.sources.catalog import publish_warehouse
from gradehouse.sources.folders import pack_documents, scan_documents
from gradehouse.sources.jdbc import Database
from gradehouse.sources.pdf import MissingPdfLibrary, get_pdf_decoder
from gradehouse.sources.tables import create_small_df
from gradehouse.sources.warehouse import bucket_by_student, open_warehouse
from gradehouse.star import Star
from gradehouse.streaming.ingest import incremental_ingest
from gradehouse.streaming.runner import finish

_ARGUMENT_HELP = {
    "source": "folder of transcript files",
    "warehouse": "root folder of the warehouse",
    "data_dir": "folder that holds each table as <table>.parquet",
    "checkpoint": "folder in which the stream keeps its progress",
    "target": "folder to write to",
    "database": "name of a database in the SQL catalog",
    "numbers": "text file, or a folder of them, with one student number per line",
    "statement": "Spark SQL over the eight tables and the bookkeeping, such as rejects",
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gradehouse").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(options.master), options) or 0
    except (FileExistsError, FileNotFoundError, MissingPdfLibrary) as error:
        parser.error(str(error))


def _load(spark: SparkSession, options: Namespace) -> None:
    """Fold a folder of transcripts into a warehouse, creating it if it is new."""
    counts = load_folder(
        spark,
        options.source,
        options.warehouse,
        batch_id=options.batch_id,
        **_get_read_options(options),
    )
    print(f"processed: {counts.processed}, failed: {counts.failed}")


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Load only the files that have arrived or been replaced since the last time."""
    locations = options.source, options.warehouse, options.checkpoint
    pace = {
        name: getattr(options, name) for name in ("interval", "max_bytes", "recheck")
    }
    finish(incremental_ingest(spark, *locations, **pace, **_get_read_options(options)))


def _pack(spark: SparkSession, options: Namespace) -> None:
    """Pack loose transcript files into Parquet, which scales to any number of them."""
    pack_documents(spark, options.source, options.target, batch_id=options.batch_id)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from exported tables, keeping their ids."""
    update_summaries(adopt_warehouse(spark, options.data_dir, options.warehouse))


def _import(spark: SparkSession, options: Namespace) -> None:
    """Start a warehouse from the database that spark.gradehouse.jdbc.url names."""
    report = import_report(
        import_warehouse(spark, _get_database(spark), options.warehouse)
    )
    report.groupBy("table_name").pivot("outcome").count().fillna(0).show(truncate=False)


def _correct(spark: SparkSession, options: Namespace) -> None:
    """Apply the corrected grades in a folder of transcripts, which a load ignores."""
    warehouse = open_warehouse(spark, options.warehouse)
    decoder = _get_read_options(options)["decoder"]
    files = scan_documents(spark, options.source, packed=options.packed)
    with batch_of_files(spark, files, decoder) as batch:
        print(f"corrected: {apply_corrections(warehouse, batch.enrolments).count()}")


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all pass counts and the course analysis, as after editing the grade scale."""
    warehouse = open_warehouse(spark, options.warehouse)
    print(f"refreshed: {refresh_summaries(warehouse)}")
    announce(warehouse)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Write the warehouse to a new folder without some students. Then delete the old one."""
    numbers = spark.read.text(options.numbers).selectExpr("trim(value) AS nrp")
    erasure = erase_students(
        open_warehouse(spark, options.warehouse), numbers, options.target
    )
    for name, count in erasure.rows_removed.items():
        print(f"{name}: {count} removed")


def _share(spark: SparkSession, options: Namespace) -> None:
    """Offer the eight tables by name in the SQL catalog, and keep them current from now on."""
    publish_warehouse(open_warehouse(spark, options.warehouse), options.database)


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """Show all grades of some students."""
    numbers = create_small_df(spark, list(zip(options.nrp)), ["nrp"])
    _write_or_show(student_records(_open_star_schema(spark, options), numbers), options)


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write the thirty standing reports as Parquet."""
    index = write_reports(
        spark, _open_star_schema(spark, options), options.target, options.nrp
    )
    index.show(index.count(), truncate=False)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run your own query."""
    warehouse = open_warehouse(spark, options.warehouse)
    Star.from_warehouse(warehouse).register_views(ignore_case=options.ignore_case)
    for table in (*METADATA_TABLES, CHANGE_FEED):
        warehouse.read(table).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(options.statement), options)


def _analyse(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis or a forecast on a warehouse."""
    _write_or_show(
        WAREHOUSE_ANALYSES[options.name](_open_star_schema(spark, options)), options
    )


def _job(spark: SparkSession, options: Namespace) -> None:
    """Run a single step, report, check or analysis on a data folder."""
    _write_or_show(DATA_FOLDER_JOBS[options.name](spark, options.data_dir), options)


def _audit(spark: SparkSession, options: Namespace) -> int:
    """Count rule violations. The status is 1 if a table breaks its own declaration."""
    star = _open_star_schema(spark, options)
    audit_warehouse(star).orderBy("rule_name").show(truncate=False)
    broken = declared_constraints(star).filter("violations > 0").collect()
    for table_name, rule_name, violations in broken:
        print(f"{table_name}: {violations} rows break {rule_name}")
    return 1 if broken else 0


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Compare the copy in the database that spark.gradehouse.jdbc.url names, and mend it."""
    publish(_open_star_schema(spark, options), _get_database(spark)).show(
        truncate=False
    )


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Update a copy in that database or in a folder from the change feed alone."""
    warehouse = open_warehouse(spark, options.warehouse)
    folder = options.folder
    copy = (
        FolderCopy(spark, folder)
        if folder
        else DatabaseCopy(spark, _get_database(spark))
    )
    for name, counts in sync_copy(warehouse, copy).items():
        print(f"{name}: {dict(counts)}")


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Fold pending upserts into their tables, and list the paths no longer in use."""
    warehouse = open_warehouse(spark, options.warehouse)
    tables = (*STAR_TABLES, *METADATA_TABLES)
    update_summaries(warehouse)
    if options.buckets is not None:
        bucket_by_student(warehouse, options.buckets)
    for table in tables:
        if options.full or warehouse[table].has_upserts():
            warehouse[table].compact()
    # Only now do the summaries, the feed and the shared tables need no superseded commit.
    announce(warehouse)
    for table in tables:
        for path in warehouse[table].obsolete_paths():
            print(path)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _get_read_options(options: Namespace) -> dict:
    return {
        "decoder": None if options.text else get_pdf_decoder(),
        "packed": options.packed,
    }


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_session(spark)
    if database is None:
        raise SystemExit(
            "Name the database in the Spark setting spark.gradehouse.jdbc.url."
        )
    return database


def _open_star_schema(spark: SparkSession, options: Namespace) -> Star:
    return Star.from_warehouse(open_warehouse(spark, options.warehouse))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gradehouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit has set it")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *arguments: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in arguments:
            added.add_argument(name, help=_ARGUMENT_HELP[name])
        return added

    load = command(_load, "source", "warehouse")
    load.add_argument(
        "--batch-id", type=int, help="number of this run; by default the next"
    )
    watch = command(_watch, "source", "warehouse", "checkpoint")
    watch.add_argument(
        "--interval", help='keep running and look this often, e.g. "5 minutes"'
    )
    watch.add_argument(
        "--max-bytes", type=int, help="load a backlog in portions of this size"
    )
    watch.add_argument(
        "--recheck", action="store_true", help="compare the bytes of all files"
    )
    for reader in (load, watch, command(_correct, "source", "warehouse")):
        reader.add_argument(
            "--text", action="store_true", help="files are form-fed text, not PDF"
        )
        reader.add_argument(
            "--packed", action="store_true", help="the source is packed Parquet"
        )

    pack = command(_pack, "source", "target")
    pack.add_argument("--batch-id", type=int, default=1, help="number of this run")
    command(_adopt, "data_dir", "warehouse")
    command(_import, "warehouse")
    command(_refresh, "warehouse")
    command(_erase, "warehouse", "numbers", "target")
    command(_share, "warehouse", "database")
    lookup = command(_lookup, "warehouse")
    lookup.add_argument("nrp", nargs="+", help="student numbers")
    report = command(_report, "warehouse", "target")
    report.add_argument(
        "--nrp", default="", help="the student whose GPA trend is reported"
    )
    sql = command(_sql, "warehouse", "statement")
    sql.add_argument("--ignore-case", action="store_true", help="in names and statuses")
    analyse = command(_analyse, "warehouse")
    job = command(_job, "data_dir")
    for chooser, names in [(analyse, WAREHOUSE_ANALYSES), (job, DATA_FOLDER_JOBS)]:
        chooser.add_argument(
            "name", choices=names, metavar="name", help="one of those below"
        )
        chooser.formatter_class = RawDescriptionHelpFormatter
        summaries = (
            f"{name}: {DATA_FOLDER_JOBS[name].__doc__.splitlines()[0]}"
            for name in names
        )
        chooser.epilog = "\n".join(summaries)
    for query in (sql, lookup, analyse, job):
        query.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        query.add_argument(
            "--rows", type=int, default=50, help="rows to show without --output"
        )

    command(_audit, "warehouse")
    command(_publish, "warehouse")
    sync = command(_sync, "warehouse")
    sync.add_argument(
        "--folder", help="keep the copy in this folder instead of the database"
    )
    compact = command(_compact, "warehouse")
    compact.add_argument(
        "--full", action="store_true", help="rewrite every table as one folder"
    )
    compact.add_argument(
        "--buckets", type=int, help="bucket grades by student; 0 goes by size"
    )
    return parser
