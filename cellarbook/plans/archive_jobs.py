"""The monthly job for every archived run at once.

Each run is a small shop of its own. Instead of starting one job per run, the
stages and gates group by ``run_id``, so thousands of runs share a few shuffles
and a run of any size is spread over tasks. A run that fails a gate releases
nothing behind it and leaves the others alone.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.functions.money import rounded_total
from cellarbook.operators import quality as q
from cellarbook.operators.revenue import MERGED_COLUMNS, TOTAL_COLUMN
from cellarbook.operators.scoring import ordinary, premium, with_z_score
from cellarbook.plans.file_jobs import (
    DETAIL_SHEET,
    MERGED_SHEET_COLUMNS,
    ORDINARY_FILE,
    PREMIUM_FILE,
    REPORT_NAME,
    SUMMARY_SHEET,
    report_publication,
)
from cellarbook.plans.quality_jobs import Expectations
from cellarbook.plans.stages import Stages
from cellarbook.sources.csv import SCORED_SCHEMA, read_csv, write_csv
from cellarbook.sources.published import Publication
from cellarbook.sources.raw import RUN, RawExtracts
from cellarbook.sources.tables import Workspace
from cellarbook.sources.workbooks import read_sheet, write_workbooks
from cellarbook.sources.xlsx import MAX_SHEET_ROWS

CLASS_FILES = {PREMIUM_FILE: premium, ORDINARY_FILE: ordinary}
CLASS_SCHEMA = T.StructType([*SCORED_SCHEMA.fields, T.StructField(RUN, T.LongType())])
DAMAGED = "_damaged"


def store_stages(ws: Workspace, raw: RawExtracts) -> dict[str, DataFrame]:
    """Write every run's stage tables, whatever its gates say: erp_clean, web_clean, merged, scored."""
    stages = Stages(raw, by=[RUN])
    tables = {name: ws.save(name, getattr(stages, name)) for name in ("erp_clean", "web_clean", "merged")}
    return tables | {"scored": ws.save("scored", with_z_score(tables["merged"], by=[RUN]))}


def all_runs(raw: RawExtracts) -> DataFrame:
    """Each run that has a row in any of the three extracts."""
    return reduce(DataFrame.union, [df.select(RUN).distinct() for df in raw.by_name().values()]).distinct()


def class_publication(ws: Workspace) -> Publication:
    """The premium and ordinary files of all runs."""
    return Publication(ws.spark, ws.path("output"), "classes", RUN)


def write_run_reports(merged: DataFrame, totals: DataFrame, folder: str, max_rows: int = MAX_SHEET_ROWS - 1) -> None:
    """One report workbook, or more where a sheet would be too long, for every run of ``totals`` (run_id, total, rows)."""
    rows = merged.select(RUN, *MERGED_COLUMNS).join(totals, RUN)
    rows = rows.unionByName(totals.where("rows = 0"), allowMissingColumns=True)
    # A very long run is dealt out to as many tasks as it needs workbooks.
    piece = F.pmod(F.xxhash64(*MERGED_COLUMNS), F.ceil(F.greatest("rows", F.lit(1)) / max_rows))
    dealt = rows.withColumn("piece", piece).repartition(RUN, "piece").sortWithinPartitions(RUN, "piece")
    total = {TOTAL_COLUMN: F.col("total")}
    write_workbooks(dealt, folder, DETAIL_SHEET, SUMMARY_SHEET, total, REPORT_NAME, max_rows, by=RUN, detail=MERGED_COLUMNS)


def backfill(ws: Workspace, raw: RawExtracts, expect: Expectations = Expectations()) -> DataFrame:
    """Run the monthly job for every run in ``raw``; one row per run with its result and figures.

    Publishes under the workspace's ``output`` the report workbooks of the runs that
    pass the totals gate, then the premium and ordinary files of those that pass all
    gates. Earlier files of the runs in ``raw`` no longer count; those of other runs
    stay as they are.
    """
    tables = store_stages(ws, raw)
    merged, scored = tables["merged"], tables["scored"]
    gates = expect.gates(by=[RUN])
    messages = ws.save("gate_messages", q.failures_by_run(gates, tables, all_runs(raw)))
    runs = messages.select(RUN)
    may_report = messages.where(F.coalesce(*[gate.name for gate in gates[:3]]).isNull()).select(RUN)
    may_publish = messages.where(F.coalesce(*[gate.name for gate in gates]).isNull()).select(RUN)

    figures = may_report.join(merged, RUN, "left").groupBy(RUN)
    totals = ws.save(
        "run_totals", figures.agg(rounded_total("chiffre_affaires").alias("total"), F.count("product_id").alias("rows"))
    )
    reports = report_publication(ws.spark, ws.path("output"), RUN)
    reports.publish({REPORT_NAME: lambda folder: write_run_reports(merged, totals, folder)}, runs)

    released = scored.join(may_publish, RUN, "left_semi").select(CLASS_SCHEMA.names)
    staged = {}
    for name, in_class in CLASS_FILES.items():
        write_csv(released.where(in_class()), ws.path("work", name), by=RUN)
        staged[name] = read_csv(ws.spark, ws.path("work", name), CLASS_SCHEMA)
    class_publication(ws).publish({name: partial(write_csv, rows, by=RUN) for name, rows in staged.items()}, runs)

    classes = (
        may_publish.join(scored, RUN, "left")
        .groupBy(RUN)
        .agg(F.count_if(premium()).alias("premium_rows"), F.count_if(ordinary()).alias("ordinary_rows"))
    )
    result = F.coalesce(*[gate.name for gate in gates], F.lit(gates[-1].pass_line()))
    return (
        messages.select(RUN, result.alias("result"))
        .join(totals, RUN, "left")
        .join(classes, RUN, "left")
        .select(RUN, "result", F.col("total").alias("ca_total"), "premium_rows", "ordinary_rows")
    )


def published_rows(ws: Workspace) -> DataFrame:
    """Rows of the published class files: run_id, file and the scored columns."""
    files = [
        class_publication(ws)
        .read(name, lambda folder: read_csv(ws.spark, folder, CLASS_SCHEMA))
        .select(RUN, F.lit(name).alias("file"), *SCORED_SCHEMA.names)
        for name in CLASS_FILES
    ]
    return reduce(DataFrame.unionByName, files)


def published_reports(ws: Workspace, damaged_ok: bool = False) -> tuple[DataFrame, DataFrame]:
    """Rows of the published reports' detail sheets and of their summary sheets, each with its run_id."""
    reports = report_publication(ws.spark, ws.path("output"), RUN)
    sheets = {DETAIL_SHEET: MERGED_SHEET_COLUMNS, SUMMARY_SHEET: [(TOTAL_COLUMN, "double")]}
    detail, summary = [
        reports.read(REPORT_NAME, lambda folder: read_sheet(ws.spark, folder, sheet, columns, damaged_ok))
        for sheet, columns in sheets.items()
    ]
    return detail, summary


def audit_published(ws: Workspace, runs: DataFrame) -> DataFrame:
    """Figures of every run's published files as they are stored, and whether the files are whole and agree.

    One row for each of ``runs``: report_rows, report_total, detail_total,
    premium_rows, ordinary_rows, status. Figures without a readable file or row are
    null. status is 'inconsistent' when a file is missing or damaged, the total is
    over a cent off the detail, or class rows differ from the report's rows; else
    'complete' with class rows, 'report_only' with a report, or 'nothing'.
    """
    detail, summary = published_reports(ws, damaged_ok=True)
    tolerant = T.StructType([*CLASS_SCHEMA.fields[:-1], T.StructField(DAMAGED, T.StringType()), CLASS_SCHEMA.fields[-1]])
    kinds = {"report": detail.withColumn(DAMAGED, F.col("row_number").isNull())}
    for name in CLASS_FILES:
        rows = class_publication(ws).read(name, lambda folder: read_csv(ws.spark, folder, tolerant, damaged=DAMAGED))
        kinds[name] = rows.withColumn(DAMAGED, F.col(DAMAGED).isNotNull())
    rows = reduce(
        DataFrame.unionByName, [df.select(RUN, *MERGED_COLUMNS, DAMAGED, F.lit(kind).alias("kind")) for kind, df in kinds.items()]
    )
    # Equal rows are counted in each kind of file first, which both compares the files and shrinks the data.
    counts = {kind: F.count_if((F.col("kind") == kind) & ~F.col(DAMAGED)).alias(kind) for kind in kinds}
    in_classes = F.col(PREMIUM_FILE) + F.col(ORDINARY_FILE)
    value = F.col("report") * F.col("chiffre_affaires").cast("decimal(28,10)")
    per_run = (
        rows.groupBy(RUN, *MERGED_COLUMNS)
        .agg(*counts.values(), F.max(DAMAGED).alias(DAMAGED))
        .groupBy(RUN)
        .agg(
            *[F.sum(kind).alias(kind) for kind in kinds],
            F.round(F.coalesce(F.sum(value), F.lit(0)), 2).cast("double").alias("detail_total"),
            F.max(DAMAGED).alias(DAMAGED),
            F.max(F.col("report") != in_classes).alias("differs"),
        )
    )
    totals = summary.groupBy(RUN).agg(
        F.min(TOTAL_COLUMN).alias("report_total"),
        F.max(TOTAL_COLUMN).alias("_greatest"),
        F.max(F.col("row_number").isNull()).alias("_unreadable"),
    )
    joined = runs.join(totals, RUN, "left").join(per_run, RUN, "left")
    has_report, has_classes = F.col("report_total").isNotNull(), in_classes > 0
    cents = lambda c: F.round(F.coalesce(c, F.lit(0.0)).cast("decimal(28,10)") * 100)
    off = F.greatest(*[F.abs(cents(F.col(c)) - cents(F.col("detail_total"))) for c in ("report_total", "_greatest")]) > 1
    status = (
        F.when(F.col("_unreadable") | F.col(DAMAGED) | (has_report & off) | (has_classes & F.col("differs")), "inconsistent")
        .when(has_classes, "complete")
        .when(has_report, "report_only")
        .otherwise("nothing")
    )
    some = lambda kind: F.when(F.col(kind) > 0, F.col(kind))
    return joined.select(
        RUN,
        some("report").alias("report_rows"),
        "report_total",
        F.when(F.col("report") > 0, F.col("detail_total")).alias("detail_total"),
        some(PREMIUM_FILE).alias("premium_rows"),
        some(ORDINARY_FILE).alias("ordinary_rows"),
        status.alias("status"),
    )


def failure_causes(tables: dict[str, DataFrame], failed: DataFrame) -> DataFrame:
    """(run_id, cause, product_id, id_web): the products and SKUs behind the gate failures of the runs in ``failed``.

    A key that a cause does not use is null. A failed run without any of the
    causes gets the cause 'figures_only': only its counts or total are off.
    """
    erp, web, merged = [tables[name].join(failed, RUN, "left_semi") for name in ("erp_clean", "web_clean", "merged")]
    pair = [RUN, "product_id", "id_web"]
    # A SKU has few products, but a product row may be repeated very often: count distinct pairs.
    shared = merged.select(*pair).distinct().groupBy(RUN, "id_web").count().where("count > 1")
    causes = {
        "product_repeated": erp.groupBy(RUN, "product_id").count().where("count > 1"),
        "sku_repeated": web.groupBy(RUN, "id_web").count().where("count > 1"),
        "sku_not_joined": web.select(RUN, "id_web").distinct().join(merged, [RUN, "id_web"], "left_anti"),
        "sku_shared": merged.select(*pair).distinct().join(shared, [RUN, "id_web"], "left_semi"),
        "revenue_missing": merged.where("chiffre_affaires IS NULL").select(*pair).distinct(),
    }

    def keyed(cause: str | None, rows: DataFrame) -> DataFrame:
        kinds = {"product_id": "int", "id_web": "string"}
        keys = [(F.col(k) if k in rows.columns else F.lit(None)).cast(kind).alias(k) for k, kind in kinds.items()]
        return rows.select(RUN, F.lit(cause).alias("cause"), *keys)

    found = reduce(DataFrame.unionByName, [keyed(cause, rows) for cause, rows in causes.items()])
    return failed.join(found, RUN, "left").withColumn("cause", F.coalesce("cause", F.lit("figures_only")))


def gate_results(tables: dict[str, DataFrame], runs: DataFrame, gates: list[q.Gate]) -> DataFrame:
    """One row per run and gate: the gate's pass line or its first failed check's message."""
    results = [
        F.struct(F.lit(g.name).alias("gate"), F.coalesce(g.name, F.lit(g.pass_line())).alias("result")) for g in gates
    ]
    return q.failures_by_run(gates, tables, runs).select(RUN, F.explode(F.array(*results)).alias("r")).select(RUN, "r.*")


def backfill_archived_runs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result, revenue and class sizes of every archived run, releasing the files of those that pass."""
    return backfill(Workspace.fresh(spark, "backfill"), RawExtracts.read_archive(spark, base_dir))


def publish_class_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the premium and ordinary files of every archived run whose gates pass; return their rows."""
    ws = Workspace.fresh(spark, "class_files")
    backfill(ws, RawExtracts.read_archive(spark, base_dir))
    return published_rows(ws)


def revenue_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the report workbooks of every archived run that passes the totals gate; return their detail rows."""
    ws = Workspace.fresh(spark, "reports")
    backfill(ws, RawExtracts.read_archive(spark, base_dir))
    return published_reports(ws)[0].select(RUN, *MERGED_COLUMNS)


def published_files_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the files of every archived run, then read them back and check that they are whole and agree."""
    ws = Workspace.fresh(spark, "published_audit")
    raw = RawExtracts.read_archive(spark, base_dir)
    backfill(ws, raw)
    return audit_published(ws, all_runs(raw))


def failed_run_causes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The products and SKUs behind every gate failure of an archived run."""
    ws = Workspace.fresh(spark, "failed_runs")
    raw = RawExtracts.read_archive(spark, base_dir)
    tables, gates = store_stages(ws, raw), Expectations().gates(by=[RUN])
    messages = q.failures_by_run(gates, tables, all_runs(raw))
    failed = messages.where(F.coalesce(*[gate.name for gate in gates]).isNotNull()).select(RUN)
    return failure_causes(tables, ws.save("failed", failed))


def single_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gate by itself on the stored stage tables of every archived run."""
    raw = RawExtracts.read_archive(spark, base_dir)
    tables = store_stages(Workspace.fresh(spark, "single_gate"), raw)
    return gate_results(tables, all_runs(raw), Expectations().gates(by=[RUN]))
