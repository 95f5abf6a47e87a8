"""Jobs that write and read files: CSV folders and spreadsheet workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.money import rounded_total
from cellarbook.operators.revenue import MERGED_COLUMNS, TOTAL_COLUMN, revenue_detail
from cellarbook.plans.sql import with_stages
from cellarbook.plans.stages import Stages
from cellarbook.sources.csv import MERGED_SCHEMA, WEB_CLEAN_SCHEMA, read_csv, write_csv
from cellarbook.sources.published import Publication
from cellarbook.sources.raw import INBOX_TABLE, WORKBOOKS_TABLE, read_table
from cellarbook.sources.tables import Workspace
from cellarbook.sources.workbooks import (
    audit_workbooks,
    decode_workbooks,
    decoding_tasks,
    ingest_log,
    raw_rows,
    read_sheet,
    write_workbooks,
)
from cellarbook.sources.xlsx import MAX_SHEET_ROWS

# Names of the report and the class files, as published.
REPORT_NAME = "rapport_chiffre_affaires"
DETAIL_SHEET = "CA par Produit"
SUMMARY_SHEET = "CA Global"
PREMIUM_FILE = "vins_premium"
ORDINARY_FILE = "vins_ordinaires"

MERGED_SHEET_COLUMNS = [
    ("product_id", "int"),
    ("id_web", "string"),
    ("nom_produit", "string"),
    ("price", "double"),
    ("total_sales", "double"),
    ("chiffre_affaires", "double"),
]

CSV_SINK_SQL = with_stages("SELECT * FROM merged", upto="merged")


def csv_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the joined revenue rows as a CSV folder and read it back with merged's schema."""
    ws = Workspace.fresh(spark, "csv_sink")
    path = ws.path("merged_csv")
    write_csv(revenue_detail(Stages.read(spark, base_dir).merged), path)
    return read_csv(spark, path, MERGED_SCHEMA)


CSV_SCAN_SQL = with_stages("SELECT * FROM web_clean", upto="web_clean")


def csv_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write web_clean as CSV, then read it back with an explicit schema."""
    ws = Workspace.fresh(spark, "csv_scan")
    path = ws.path("web_clean_csv")
    write_csv(Stages.read(spark, base_dir).web_clean, path)
    return read_csv(spark, path, WEB_CLEAN_SCHEMA)


def report_publication(spark: SparkSession, output: str, run: str | None = None) -> Publication:
    """The revenue report in an output folder; with ``run``, the reports of many runs."""
    return Publication(spark, output, "report", run)


def publish_revenue_report(merged: DataFrame, output: str) -> None:
    """Publish the two-sheet revenue report (detail and grand total) in the folder ``output``.

    ``merged`` should be a written table: it is read for the total, the row
    count and the detail. Workbooks hold up to a full sheet each, so their
    number follows the row count rather than the cluster's partitioning; the
    detail is coalesced (merging scan partitions, no shuffle) to that number.
    """
    figures = merged.agg(rounded_total("chiffre_affaires").alias("total"), F.count(F.lit(1)).alias("rows")).collect()[0]
    workbooks = max(1, -(-figures["rows"] // (MAX_SHEET_ROWS - 1)))
    detail, total = revenue_detail(merged).coalesce(workbooks), {TOTAL_COLUMN: figures["total"]}
    report_publication(merged.sparkSession, output).publish(
        {REPORT_NAME: lambda folder: write_workbooks(detail, folder, DETAIL_SHEET, SUMMARY_SHEET, total, REPORT_NAME)}
    )


def read_report_detail(spark: SparkSession, output: str) -> DataFrame | None:
    """Detail rows of the report published in ``output``; None if there is none."""
    rows = report_publication(spark, output).read(
        REPORT_NAME, lambda folder: read_sheet(spark, folder, DETAIL_SHEET, MERGED_SHEET_COLUMNS)
    )
    return rows and rows.select(*MERGED_COLUMNS)


XLSX_SINK_SQL = CSV_SINK_SQL


def xlsx_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the revenue detail and total as workbooks; return the detail rows read back."""
    ws = Workspace.fresh(spark, "xlsx_sink")
    # The total and the detail both read the joined rows: write them once.
    merged = ws.save("merged", Stages.read(spark, base_dir).merged)
    publish_revenue_report(merged, ws.path("output"))
    return read_report_detail(spark, ws.path("output"))


def xlsx_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every ERP catalogue workbook in the landing table, typed."""
    files = read_table(spark, base_dir, WORKBOOKS_TABLE).where(F.col("path").startswith("landing/erp/"))
    decoded = decode_workbooks(files, strict=True)
    return decoded.where(~F.col("is_file_row")).select(
        "path", "row_number", "product_id", "price", "stock_quantity", "stock_status"
    )


def ingest_workbooks(ws: Workspace, files: DataFrame) -> DataFrame:
    """Append accepted files' rows to raw_erp, raw_liaison, raw_web; write and return the ingest log.

    Ingesting is idempotent: files already in the log are skipped, and rows of
    a file already present in a raw table (a run stopped before writing its
    log) are not appended again. The log is written last.
    """
    # Told from the delivered table alone, before the log's own files join in.
    tasks = decoding_tasks(files)
    if ws.exists("ingest_log"):
        files = files.join(ws.table("ingest_log").select("path"), "path", "left_anti")
    decoded = ws.save("ingest_decoded", decode_workbooks(files, strict=False, tasks=tasks))
    for kind, table in (("erp", "raw_erp"), ("liaison", "raw_liaison"), ("web", "raw_web")):
        rows = raw_rows(decoded, kind)
        if ws.exists(table):
            rows = rows.join(ws.table(table).select("path").distinct(), "path", "left_anti")
        ws.append(table, rows)
    return ws.append("ingest_log", ingest_log(decoded))


def workbook_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landed workbooks into the three raw tables with a per-file log."""
    ws = Workspace.fresh(spark, "workbook_ingest")
    return ingest_workbooks(ws, read_table(spark, base_dir, WORKBOOKS_TABLE))


def workbook_cell_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cell kinds per required column of every delivered workbook, and which columns or files are bad."""
    return audit_workbooks(read_table(spark, base_dir, INBOX_TABLE))
