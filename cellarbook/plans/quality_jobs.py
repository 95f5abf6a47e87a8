"""Quality-check jobs: single checks, the four gates, and the audit of all gates.

A gate job writes its check rows to the table ``gate_results`` of its
workspace and returns them, passed or not. The application around it ends with
the first failed check's message: ``python -m cellarbook.plans.quality_jobs``
prints the rows, then the message, and exits with status 1. The audit job
evaluates every check of every gate.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.operators import quality as q
from cellarbook.operators.scoring import with_z_score
from cellarbook.plans.sql import with_stages
from cellarbook.plans.stages import Stages
from cellarbook.session import JOB_CONF
from cellarbook.sources.raw import RUN
from cellarbook.sources.tables import Workspace


@dataclass(frozen=True)
class Expectations:
    """Figures the gates compare the data with; the defaults fit the original dataset."""

    erp_rows: int = q.DEFAULT_ERP_ROWS
    web_rows: int = q.DEFAULT_WEB_ROWS
    merged_rows: int = q.DEFAULT_MERGED_ROWS
    control_total: float = q.DEFAULT_CONTROL_TOTAL
    premium_rows: int = q.DEFAULT_PREMIUM_ROWS
    tolerance: float = q.DEFAULT_TOLERANCE

    def gates(self, by: Sequence[str] = ()) -> list[q.Gate]:
        """The four gates in order; ``by`` names the columns that tell runs apart."""
        return [
            q.cleaning_gate(self.erp_rows, self.web_rows),
            q.join_gate(self.merged_rows, by),
            q.totals_gate(self.control_total, self.tolerance),
            q.classification_gate(self.premium_rows, self.control_total, self.tolerance),
        ]


def gate_inputs(stages: Stages, scored: DataFrame | None = None) -> dict[str, DataFrame]:
    """The tables the gates read, by the names their checks use."""
    return {
        "erp_clean": stages.erp_clean,
        "web_clean": stages.web_clean,
        "merged": stages.merged,
        "scored": stages.scored if scored is None else scored,
    }


def gate_rows(ws: Workspace, gate: q.Gate, tables: dict[str, DataFrame]) -> DataFrame:
    """Evaluate a gate and write its rows to gate_results, in place of those of an earlier try."""
    results = q.evaluate(gate, tables)
    if ws.exists("gate_results"):
        others = F.col("gate") != gate.name
        ws.replace("gate_results", lambda earlier: earlier.where(others).unionByName(results))
    else:
        ws.save("gate_results", results)
    return ws.table("gate_results").where(F.col("gate") == gate.name)


def run_gate(ws: Workspace, gate: q.Gate, tables: dict[str, DataFrame]) -> DataFrame:
    """The gate's rows; raises GateFailure, which carries them, if a check failed."""
    return q.enforce(gate, gate_rows(ws, gate, tables))


def _gate_job(spark: SparkSession, base_dir: str, gate: q.Gate) -> DataFrame:
    ws = Workspace.fresh(spark, gate.name)
    return gate_rows(ws, gate, gate_inputs(Stages.read(spark, base_dir)))


def cleaning_gate_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Gate 1: unique clean keys and the expected clean row counts."""
    return _gate_job(spark, base_dir, expect.gates()[0])


def join_gate_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Gate 2: non-null keys, unique key pairs and the expected joined row count."""
    return _gate_job(spark, base_dir, expect.gates()[1])


def totals_gate_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Gate 3: no missing units or revenue, total matching the control figure."""
    return _gate_job(spark, base_dir, expect.gates()[2])


def classification_gate_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Gate 4: expected premium count, all others ordinary, disjoint classes, unchanged total."""
    return _gate_job(spark, base_dir, expect.gates()[3])


def materialized_inputs(ws: Workspace, stages: Stages) -> dict[str, DataFrame]:
    """Gate inputs written once as tables, so the join behind three gates and the scores runs once."""
    merged = ws.save("merged", stages.merged)
    return {
        "erp_clean": stages.erp_clean,
        "web_clean": stages.web_clean,
        "merged": merged,
        "scored": with_z_score(merged),
    }


def quality_gate_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Audit: all sixteen checks of the four gates, evaluated without stopping."""
    tables = materialized_inputs(Workspace.fresh(spark, "quality_audit"), Stages.read(spark, base_dir))
    return q.evaluate_all(expect.gates(), tables)


def case_when_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """The cleaning gate's verdict as text: first failed check's message, or its pass line."""
    return q.verdict(expect.gates()[0], gate_inputs(Stages.read(spark, base_dir)))


QUALITY_GATE_SQL = with_stages(
    """
SELECT * FROM (
  SELECT 'tests_nettoyage' AS gate, 1 AS position, 'erp_unique' AS "check",
         CAST((SELECT count(*) - count(DISTINCT product_id) FROM erp_clean) AS DOUBLE) AS observed,
         CAST(0 AS DOUBLE) AS expected
  UNION ALL SELECT 'tests_nettoyage', 2, 'web_unique',
         CAST((SELECT count(*) - count(DISTINCT id_web) FROM web_clean) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_nettoyage', 3, 'erp_rows', CAST((SELECT count(*) FROM erp_clean) AS DOUBLE), 825.0
  UNION ALL SELECT 'tests_nettoyage', 4, 'web_rows', CAST((SELECT count(*) FROM web_clean) AS DOUBLE), 714.0
  UNION ALL SELECT 'tests_jointure', 1, 'product_id_not_null',
         CAST((SELECT count(*) FROM merged WHERE product_id IS NULL) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_jointure', 2, 'id_web_not_null',
         CAST((SELECT count(*) FROM merged WHERE id_web IS NULL) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_jointure', 3, 'key_pairs_unique',
         CAST((SELECT count(*) FROM (SELECT product_id, id_web FROM merged GROUP BY 1, 2 HAVING count(*) > 1)) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_jointure', 4, 'merged_rows', CAST((SELECT count(*) FROM merged) AS DOUBLE), 714.0
  UNION ALL SELECT 'tests_totaux', 1, 'total_sales_not_null',
         CAST((SELECT count(*) FROM merged WHERE total_sales IS NULL) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_totaux', 2, 'chiffre_affaires_not_null',
         CAST((SELECT count(*) FROM merged WHERE chiffre_affaires IS NULL) AS DOUBLE), 0.0
  UNION ALL SELECT 'tests_totaux', 3, 'revenue_total',
         CAST((SELECT COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) FROM merged) AS DOUBLE), 70568.60
  UNION ALL SELECT 'validation_tri_vins', 1, 'premium_rows',
         CAST((SELECT count(*) FROM scored WHERE z_score > 2) AS DOUBLE), 30.0
  UNION ALL SELECT 'validation_tri_vins', 2, 'ordinary_rows',
         CAST((SELECT count(*) FROM scored WHERE z_score <= 2) AS DOUBLE),
         CAST((SELECT count(*) - 30 FROM scored) AS DOUBLE)
  UNION ALL SELECT 'validation_tri_vins', 3, 'premium_and_ordinary',
         CAST((SELECT count(*) FROM scored WHERE z_score > 2 AND z_score <= 2) AS DOUBLE), 0.0
  UNION ALL SELECT 'validation_tri_vins', 4, 'ordinary_and_premium',
         CAST((SELECT count(*) FROM scored WHERE z_score <= 2 AND z_score > 2) AS DOUBLE), 0.0
  UNION ALL SELECT 'validation_tri_vins', 5, 'revenue_total',
         CAST((SELECT COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) FROM scored) AS DOUBLE), 70568.60
) checks,
LATERAL (SELECT CASE WHEN "check" = 'revenue_total'
                     THEN abs(CAST(observed AS DECIMAL(38,10)) - CAST(expected AS DECIMAL(38,10))) < 0.01
                     ELSE observed = expected END AS passed)
""",
    upto="scored",
)


def check_unique_key_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key uniqueness of erp_clean.product_id and web_clean.id_web."""
    s = Stages.read(spark, base_dir)
    return q.check_unique_key([("erp_clean", s.erp_clean, "product_id"), ("web_clean", s.web_clean, "id_web")])


CHECK_UNIQUE_KEY_SQL = with_stages(
    """
SELECT 'erp_clean' AS table_name, 'product_id' AS key_column, count(*) AS rows,
       count(DISTINCT product_id) AS distinct_keys, count(*) = count(DISTINCT product_id) AS passed FROM erp_clean
UNION ALL
SELECT 'web_clean', 'id_web', count(*), count(DISTINCT id_web), count(*) = count(DISTINCT id_web) FROM web_clean
""",
    upto="liaison_clean",
)


def check_row_count_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Row counts of erp_clean, web_clean and merged against their expected counts."""
    s = Stages.read(spark, base_dir)
    return q.check_row_count(
        [
            ("erp_clean", s.erp_clean, expect.erp_rows),
            ("web_clean", s.web_clean, expect.web_rows),
            ("merged", s.merged, expect.merged_rows),
        ]
    )


CHECK_ROW_COUNT_SQL = with_stages(
    """
SELECT 'erp_clean' AS table_name, count(*) AS rows, 825 AS expected, count(*) = 825 AS passed FROM erp_clean
UNION ALL SELECT 'web_clean', count(*), 714, count(*) = 714 FROM web_clean
UNION ALL SELECT 'merged', count(*), 714, count(*) = 714 FROM merged
""",
    upto="merged",
)


def check_not_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null counts of the joined rows' keys, units and revenue."""
    merged = Stages.read(spark, base_dir).merged
    return q.check_not_null(merged, ["product_id", "id_web", "total_sales", "chiffre_affaires"])


CHECK_NOT_NULL_SQL = with_stages(
    """
SELECT column_name, null_rows, null_rows = 0 AS passed FROM (
  SELECT 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM merged
  UNION ALL SELECT 'id_web', count(*) FILTER (WHERE id_web IS NULL) FROM merged
  UNION ALL SELECT 'total_sales', count(*) FILTER (WHERE total_sales IS NULL) FROM merged
  UNION ALL SELECT 'chiffre_affaires', count(*) FILTER (WHERE chiffre_affaires IS NULL) FROM merged
)
""",
    upto="merged",
)


def check_unique_composite_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicated (product_id, id_web) groups among the joined rows."""
    return q.check_unique_composite(Stages.read(spark, base_dir).merged, ["product_id", "id_web"])


CHECK_UNIQUE_COMPOSITE_SQL = with_stages(
    """
SELECT count(*) AS duplicated_groups, CAST(COALESCE(sum(cnt), 0) AS BIGINT) AS duplicated_rows,
       count(*) = 0 AS passed
FROM (SELECT product_id, id_web, count(*) AS cnt FROM merged GROUP BY 1, 2 HAVING count(*) > 1)
""",
    upto="merged",
)


def check_control_total_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Exact revenue total reconciled with the control figure under a strict tolerance."""
    return q.check_control_total(Stages.read(spark, base_dir).merged, expect.control_total, expect.tolerance)


CHECK_CONTROL_TOTAL_SQL = with_stages(
    """
SELECT CAST(t AS DOUBLE) AS total, CAST(70568.60 AS DOUBLE) AS control, abs(t - 70568.60) < 0.01 AS passed
FROM (SELECT COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) AS t FROM merged)
""",
    upto="merged",
)


def within_tolerance_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Revenue total, control, their absolute difference and whether it is within the tolerance."""
    return q.within_tolerance_report(Stages.read(spark, base_dir).merged, expect.control_total, expect.tolerance)


WITHIN_TOLERANCE_SQL = with_stages(
    """
SELECT CAST(t AS DOUBLE) AS total, CAST(70568.60 AS DOUBLE) AS control, CAST(abs(t - 70568.60) AS DOUBLE) AS difference,
       abs(t - 70568.60) < 0.01 AS within
FROM (SELECT COALESCE(sum(CAST(chiffre_affaires AS DECIMAL(38,10))), 0) AS t FROM merged)
""",
    upto="merged",
)


def check_class_count_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Premium rows of the scored table against the expected count."""
    return q.check_class_count(Stages.read(spark, base_dir).scored, expect.premium_rows)


CHECK_CLASS_COUNT_SQL = with_stages(
    "SELECT count(*) FILTER (WHERE z_score > 2) AS premium_rows, 30 AS expected, "
    "count(*) FILTER (WHERE z_score > 2) = 30 AS passed FROM scored",
    upto="scored",
)


def check_class_remainder_job(spark: SparkSession, base_dir: str, expect: Expectations = Expectations()) -> DataFrame:
    """Ordinary rows against all rows minus the expected premium count."""
    return q.check_class_remainder(Stages.read(spark, base_dir).scored, expect.premium_rows)


CHECK_CLASS_REMAINDER_SQL = with_stages(
    "SELECT count(*) FILTER (WHERE z_score <= 2) AS ordinary_rows, count(*) - 30 AS expected, "
    "count(*) FILTER (WHERE z_score <= 2) = count(*) - 30 AS passed FROM scored",
    upto="scored",
)


def check_classes_disjoint_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows falling in both the premium and the ordinary class."""
    return q.check_classes_disjoint(Stages.read(spark, base_dir).scored)


CHECK_CLASSES_DISJOINT_SQL = with_stages(
    "SELECT count(*) FILTER (WHERE z_score > 2 AND z_score <= 2) AS overlap_rows, "
    "count(*) FILTER (WHERE z_score > 2 AND z_score <= 2) = 0 AS passed FROM scored",
    upto="scored",
)


def scalar_subquery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-table counts of the scored rows: all, each class, and the unscored remainder."""
    return q.class_counts(Stages.read(spark, base_dir).scored)


SCALAR_SUBQUERY_SQL = with_stages(
    """
SELECT a AS all_rows, p AS premium_rows, o AS ordinary_rows, a - p - o AS unscored_rows, o = a - p AS consistent
FROM (SELECT (SELECT count(*) FROM scored) AS a,
             (SELECT count(*) FROM scored WHERE z_score > 2) AS p,
             (SELECT count(*) FROM scored WHERE z_score <= 2) AS o)
""",
    upto="scored",
)


def main(argv: list[str] | None = None) -> int:
    """Run one gate: ``python -m cellarbook.plans.quality_jobs GATE --raw-dir D [figures]``.

    With ``--table NAME=PATH`` it reads stage tables that are already stored
    instead of computing them, and with ``--run-id`` only one run's rows of them.
    """
    names = [gate.name for gate in Expectations().gates()]
    parser = argparse.ArgumentParser(description="Check one quality gate; exit with status 1 if it fails.")
    parser.add_argument("gate", choices=names)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw-dir", help="folder with the raw Parquet tables")
    source.add_argument(
        "--table",
        action="append",
        metavar="NAME=PATH",
        help="a stored stage table (erp_clean, web_clean, merged or scored); repeat for each the gate reads",
    )
    parser.add_argument("--run-id", type=int, help="check only this run's rows of the stored tables")
    for f in fields(Expectations):
        parser.add_argument(f"--{f.name.replace('_', '-')}", type=type(f.default), default=f.default)
    args = parser.parse_args(argv)
    if args.run_id is not None and not args.table:
        parser.error("--run-id needs --table")
    builder = SparkSession.builder.appName(f"gate-{args.gate}")
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    gate = Expectations(**{f.name: getattr(args, f.name) for f in fields(Expectations)}).gates()[names.index(args.gate)]
    if args.table:
        stored = {name: spark.read.parquet(path) for name, path in (t.split("=", 1) for t in args.table)}
        missing = {c.table for c in gate.checks} - set(gate.derived) - set(stored)
        if missing:
            parser.error(f"{gate.name} also reads {', '.join(sorted(missing))}")
        if args.run_id is not None:
            stored = {name: df.where(F.col(RUN) == args.run_id) for name, df in stored.items()}
        rows = gate_rows(Workspace.fresh(spark, gate.name), gate, stored)
    else:
        rows = _gate_job(spark, args.raw_dir, gate)
    rows.orderBy("position").show(truncate=False)
    message = q.first_failure(gate, rows)
    print(message or gate.pass_line())
    return int(message is not None)


if __name__ == "__main__":
    raise SystemExit(main())
