"""The monthly revenue run: clean, join, total, classify and publish behind four gates.

One Spark application runs every stage. Stage outputs are Parquet table
versions or file folders inside the run's folder, and each finished stage is
recorded (``_stages/<stage>.json``) with a fingerprint of its inputs: the raw
files, the upstream stages and the expectations it checks. Starting the run
again with the same run identifier reuses every recorded stage whose
fingerprint still matches, recomputes the rest, and, when a gate now fails,
withdraws the outputs its earlier attempt had published behind that gate. A
stage's output becomes part of the run only when its record is renamed into
place, so an interrupted stage is simply done again.

Order of effects: gate 1 after cleaning, gate 2 after the join, gate 3 before
the report, the report workbook, the scored table, gate 4, and only then the
premium and ordinary CSV folders. The run returns the check rows of every gate
it evaluated and ends with ``GateFailure`` at the first failing gate.
"""

from __future__ import annotations

import argparse
import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators import quality as q
from cellarbook.operators.cleaning import clean_catalog, clean_product_links, clean_web_products
from cellarbook.operators.revenue import MERGED_COLUMNS, product_revenue
from cellarbook.operators.scoring import ordinary, premium, with_z_score
from cellarbook.plans.file_jobs import ORDINARY_FILE, PREMIUM_FILE, REPORT_NAME, publish_revenue_report, report_publication
from cellarbook.plans.quality_jobs import Expectations
from cellarbook.sources.csv import SCORED_SCHEMA, read_csv, write_csv
from cellarbook.sources.files import file_fingerprint, read_record, remove_tree, write_record
from cellarbook.session import JOB_CONF, new_run_id
from cellarbook.sources.published import Publication
from cellarbook.sources.raw import RawExtracts
from cellarbook.sources.tables import Workspace
from cellarbook.sources.workbooks import DECODED_SCHEMA, decode_workbooks, landing_files, raw_rows

# Stages in run order.
STAGES = [
    "clean",
    "gate_cleaning",
    "merged",
    "gate_join",
    "gate_totals",
    "report",
    "scored",
    "gate_classification",
    "publish",
]

# What each stage makes below the run's folder, and its named tables.
STAGE_FOLDERS = {
    # A publication's record goes first, so that readers never look for files that are gone.
    "report": [("output", "_report.json"), ("output", REPORT_NAME)],
    "scored": [("work", PREMIUM_FILE), ("work", ORDINARY_FILE)],
    "publish": [("output", "_classes.json"), ("output", PREMIUM_FILE), ("output", ORDINARY_FILE)],
}
STAGE_TABLES = {"clean": ["erp_clean", "web_clean", "liaison_clean"], "merged": ["merged"], "scored": ["merged"]}


def _digest(*parts) -> str:
    return hashlib.sha256(json.dumps(parts, sort_keys=True, default=str).encode()).hexdigest()[:16]


class MonthlyRun:
    """One run identifier's folder, tables and stage records."""

    def __init__(
        self,
        spark: SparkSession,
        raw: RawExtracts,
        output: str,
        run_id: str,
        expect: Expectations = Expectations(),
    ):
        self.spark = spark
        self.raw = raw
        self.expect = expect
        self.folder = f"{output.rstrip('/')}/runs/{run_id}"
        self.ws = Workspace(spark, self.folder, f"monthly_{''.join(c if c.isalnum() else '_' for c in run_id)}")
        self.fingerprints: dict[str, str] = {}

    # ---- stage bookkeeping ------------------------------------------------

    def _record_path(self, stage: str) -> str:
        return self.ws.path("_stages", f"{stage}.json")

    def _stage(self, stage: str, fingerprint: str, compute: Callable[[], dict]) -> dict:
        """Reuse the recorded output of ``stage`` if its fingerprint matches, else compute and record it."""
        self.fingerprints[stage] = fingerprint
        record = read_record(self._record_path(stage))
        if record is not None and record.get("fingerprint") == fingerprint:
            self._register(record)
            return record
        # Published files stay in use until the stage that replaces them is done, or a gate before it fails.
        record = compute()
        record["fingerprint"] = fingerprint
        write_record(self._record_path(stage), record)
        return record

    def _register(self, record: dict) -> None:
        """Point the run's named tables at a recorded stage's table versions (after a restart)."""
        for name, location in record.get("tables", {}).items():
            if self.ws.location(name) != location:
                self.ws.point(name, location)

    def _withdraw(self, first: int) -> None:
        """Remove what this run's stages from position ``first`` on have made, recorded or not.

        A table that an earlier stage made too goes back to that stage's version.
        """
        for stage in STAGES[first:]:
            remove_tree(self._record_path(stage))
            for parts in STAGE_FOLDERS.get(stage, []):
                remove_tree(self.ws.path(*parts))
            for name in STAGE_TABLES.get(stage, []):
                self.ws.drop(name)
        for stage in STAGES[:first]:
            self._register(read_record(self._record_path(stage)) or {})

    # ---- gates ------------------------------------------------------------

    def _gate(self, stage: str, gate: q.Gate, upstream: list[str], inputs: Callable[[], dict]) -> dict:
        fingerprint = _digest(stage, [self.fingerprints[u] for u in upstream], [
            (c.position, c.name, c.message) for c in gate.checks
        ], self.expect)

        def compute() -> dict:
            results = q.evaluate(gate, inputs())
            location = self.ws.path("gates", gate.name, fingerprint)
            results.write.mode("overwrite").parquet(location)
            message = q.first_failure(gate, self.spark.read.parquet(location))
            return {"results": location, "failure": message}

        return self._stage(stage, fingerprint, compute)

    def _results(self, records: list[dict]) -> DataFrame:
        frames = [self.spark.read.parquet(r["results"]) for r in records]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*q.RESULT_COLUMNS)

    def _check(self, gate_stage: str, gate: q.Gate, record: dict, evaluated: list[dict]) -> None:
        if record["failure"] is not None:
            self._withdraw(STAGES.index(gate_stage) + 1)
            results = self._results(evaluated)
            raise q.GateFailure(gate.name, record["failure"], results)

    # ---- the run ----------------------------------------------------------

    def run(self) -> DataFrame:
        gates = self.expect.gates()
        evaluated: list[dict] = []
        raw_fp = _digest("raw", [file_fingerprint(df.inputFiles()) for df in self.raw.by_name().values()])

        def clean() -> dict:
            self.ws.save("erp_clean", clean_catalog(self.raw.erp))
            self.ws.save("web_clean", clean_web_products(self.raw.web))
            self.ws.save("liaison_clean", clean_product_links(self.raw.links))
            return {"tables": {n: self.ws.location(n) for n in ("erp_clean", "web_clean", "liaison_clean")}}

        self._stage("clean", _digest("clean", raw_fp), clean)

        g1 = self._gate(
            "gate_cleaning",
            gates[0],
            ["clean"],
            lambda: {"erp_clean": self.ws.table("erp_clean"), "web_clean": self.ws.table("web_clean")},
        )
        evaluated.append(g1)
        self._check("gate_cleaning", gates[0], g1, evaluated)

        def merged() -> dict:
            self.ws.save(
                "merged",
                product_revenue(
                    self.ws.table("erp_clean"),
                    self.ws.table("liaison_clean"),
                    self.ws.table("web_clean"),
                ),
            )
            return {"tables": {"merged": self.ws.location("merged")}}

        merged_rec = self._stage("merged", _digest("merged", self.fingerprints["clean"]), merged)
        merged_location = merged_rec["tables"]["merged"]

        def merged_table() -> DataFrame:
            return self.spark.read.parquet(merged_location)

        g2 = self._gate("gate_join", gates[1], ["merged"], lambda: {"merged": merged_table()})
        evaluated.append(g2)
        self._check("gate_join", gates[1], g2, evaluated)

        g3 = self._gate("gate_totals", gates[2], ["merged"], lambda: {"merged": merged_table()})
        evaluated.append(g3)
        self._check("gate_totals", gates[2], g3, evaluated)

        def report() -> dict:
            output = self.ws.path("output")
            publish_revenue_report(merged_table(), output)
            report_publication(self.spark, output).remove_unpublished([REPORT_NAME])
            return {"published": [REPORT_NAME]}

        self._stage("report", _digest("report", self.fingerprints["merged"], self.fingerprints["gate_totals"]), report)

        def scored() -> dict:
            self.ws.save("merged", with_z_score(merged_table()).select(*MERGED_COLUMNS, "z_score"))
            scored_table = self.ws.table("merged")
            write_csv(scored_table.where(premium()), self.ws.path("work", PREMIUM_FILE))
            write_csv(scored_table.where(ordinary()), self.ws.path("work", ORDINARY_FILE))
            return {"tables": {"merged": self.ws.location("merged")}}

        scored_rec = self._stage("scored", _digest("scored", self.fingerprints["merged"]), scored)
        scored_location = scored_rec["tables"]["merged"]

        g4 = self._gate(
            "gate_classification",
            gates[3],
            ["scored"],
            lambda: {"scored": self.spark.read.parquet(scored_location)},
        )
        evaluated.append(g4)
        self._check("gate_classification", gates[3], g4, evaluated)

        def publish() -> dict:
            files = [PREMIUM_FILE, ORDINARY_FILE]
            staged = {name: read_csv(self.spark, self.ws.path("work", name), SCORED_SCHEMA) for name in files}
            classes = Publication(self.spark, self.ws.path("output"), "classes")
            classes.publish({name: partial(write_csv, rows) for name, rows in staged.items()})
            classes.remove_unpublished(files)
            return {"published": files}

        self._stage(
            "publish", _digest("publish", self.fingerprints["scored"], self.fingerprints["gate_classification"]), publish
        )
        return self._results(evaluated)


def monthly_revenue_run(
    spark: SparkSession,
    raw: RawExtracts,
    output: str,
    run_id: str,
    expect: Expectations = Expectations(),
) -> DataFrame:
    """Run (or resume) the monthly job; return the gate rows, or raise GateFailure at a failing gate."""
    return MonthlyRun(spark, raw, output, run_id, expect).run()


def published_class_rows(spark: SparkSession, run_folder: str) -> DataFrame | None:
    """Rows of the published premium and ordinary files with the file they are in; None before any is published."""
    classes = Publication(spark, f"{run_folder}/output", "classes")
    if not classes.versions():
        return None
    files = [
        classes.read(name, lambda folder: read_csv(spark, folder, SCORED_SCHEMA)).select(F.lit(name).alias("file"), "*")
        for name in (PREMIUM_FILE, ORDINARY_FILE)
    ]
    return files[0].unionByName(files[1])


def monthly_revenue_run_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """The monthly job over a data folder: the check rows of every gate up to the first that fails.

    Nothing behind a failed gate runs. The application (``main``) ends with that gate's error.
    """
    ws = Workspace.fresh(spark, "monthly")
    return _evaluated(spark, RawExtracts.read(spark, base_dir), ws.folder, expect)


def _evaluated(spark: SparkSession, raw: RawExtracts, output: str, expect: Expectations) -> DataFrame:
    try:
        return monthly_revenue_run(spark, raw, output, "run", expect)
    except q.GateFailure as failure:
        return failure.results


def resume_monthly_run_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Start the monthly job, then start it again under the same run identifier, as after a stop.

    The second start reuses every finished stage and returns the same rows
    as one uninterrupted run.
    """
    ws = Workspace.fresh(spark, "monthly_resume")
    raw = RawExtracts.read(spark, base_dir)
    _evaluated(spark, raw, ws.folder, expect)
    return _evaluated(spark, raw, ws.folder, expect)


def raw_from_landing(spark: SparkSession, landing: str, output: str) -> RawExtracts:
    """Raw extracts decoded from a landing folder of workbooks (erp/, liaison/, web/ subfolders).

    Each workbook is decoded once: the rows are stored under ``output`` by the names,
    sizes and times of the landed files, and used again while these are unchanged.
    A damaged workbook, or one without a required column, ends the run with an
    error that names it.
    """
    files = landing_files(spark, landing)
    folder = f"{output.rstrip('/')}/landed/{_digest(file_fingerprint(files.inputFiles()))}"
    if (record := read_record(f"{folder}/_decoded.json")) is None:
        record = {"rows": f"{folder}/v-{new_run_id()}"}
        decode_workbooks(files, strict=True, tasks=0).write.partitionBy("kind").parquet(record["rows"])
        write_record(f"{folder}/_decoded.json", record)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(record["rows"])
    return RawExtracts(*[raw_rows(decoded, kind).drop("path") for kind in ("erp", "liaison", "web")])


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m cellarbook.plans.monthly --raw-dir D --output O --run-id R [figures]``.

    Under spark-submit, ship the package with ``--py-files`` and run this module.
    """
    parser = argparse.ArgumentParser(description="Monthly revenue run behind four quality gates.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw-dir", help="folder with erp_catalog, product_links, web_export Parquet tables")
    source.add_argument("--landing-dir", help="folder of workbook extracts in erp/, liaison/, web/")
    parser.add_argument("--output", required=True, help="shared output folder")
    parser.add_argument("--run-id", required=True, help="run identifier; the same id resumes a stopped run")
    defaults = Expectations()
    parser.add_argument("--erp-rows", type=int, default=defaults.erp_rows)
    parser.add_argument("--web-rows", type=int, default=defaults.web_rows)
    parser.add_argument("--merged-rows", type=int, default=defaults.merged_rows)
    parser.add_argument("--control-total", type=float, default=defaults.control_total)
    parser.add_argument("--premium-rows", type=int, default=defaults.premium_rows)
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"monthly-revenue-{args.run_id}")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    raw = (
        RawExtracts.read(spark, args.raw_dir) if args.raw_dir else raw_from_landing(spark, args.landing_dir, args.output)
    )
    expect = Expectations(args.erp_rows, args.web_rows, args.merged_rows, args.control_total, args.premium_rows)
    try:
        rows = monthly_revenue_run(spark, raw, args.output, args.run_id, expect)
    except q.GateFailure as failure:
        failure.results.show(truncate=False)
        print(failure.message)
        return 1
    rows.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
