"""End-to-end monthly run: gates, published outputs, gate failures and resumption."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellarbook.operators.quality import GateFailure
from cellarbook.plans.file_jobs import read_report_detail
from cellarbook.plans.monthly import MonthlyRun, monthly_revenue_run, published_class_rows
from cellarbook.plans.quality_jobs import Expectations
from cellarbook.sources.raw import RawExtracts


def passing_extracts(spark, folder: str) -> RawExtracts:
    """Extracts built to meet the default expectations: 825 ERP rows, 714 web rows,
    714 joined rows, revenue 70,568.60 and 30 premium products (made-up data)."""
    erp, links, web = [], [], []
    for pid in range(1, 826):
        price = 150.0 if pid <= 30 else (9.8 if pid == 714 else 20.0)
        erp.append((float(pid), price, 5, "instock"))
        erp.append((float(pid), price, 5, "instock"))  # exact repeat, removed by cleaning
        if pid <= 714:
            sku = f"w{pid}"
            links.append((float(pid), sku))
            units = 2.0 if pid <= 30 else (707.0 if pid == 714 else 4.0)
            web.append((sku, units, f"Vin {pid}, \"cuvée\"", "product"))
            web.append((sku, 1.0, f"vin-{pid}.jpg", "attachment"))
        else:
            links.append((float(pid), None))
    erp.append((None, 99.0, 1, "instock"))
    frames = {
        "erp_catalog": spark.createDataFrame(erp, "product_id double, price double, stock_quantity bigint, stock_status string"),
        "product_links": spark.createDataFrame(links, "product_id double, id_web string"),
        "web_export": spark.createDataFrame(web, "sku string, total_sales double, post_title string, post_type string"),
    }
    for name, df in frames.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return RawExtracts.read(spark, folder)


@pytest.fixture(scope="module")
def raw_folder(spark):
    folder = tempfile.mkdtemp(prefix="cellarbook-monthly-in-")
    passing_extracts(spark, folder)
    return folder


@pytest.fixture(scope="module")
def raw(spark, raw_folder):
    return RawExtracts.read(spark, raw_folder)


def _rows(df):
    return {(r["gate"], r["position"]): (r["observed"], r["expected"], r["passed"]) for r in df.collect()}


def test_run_passes_all_gates_and_publishes(spark, raw):
    out = tempfile.mkdtemp(prefix="cellarbook-monthly-")
    rows = _rows(monthly_revenue_run(spark, raw, out, "m1"))
    assert len(rows) == 16 and all(v[2] for v in rows.values())
    assert rows[("tests_nettoyage", 3)][0] == 825
    assert rows[("tests_jointure", 4)][0] == 714
    assert abs(rows[("tests_totaux", 3)][0] - 70568.60) < 1e-6
    assert rows[("validation_tri_vins", 1)][0] == 30
    run_folder = os.path.join(out, "runs", "m1")
    detail = read_report_detail(spark, os.path.join(run_folder, "output"))
    assert detail.count() == 714
    published = published_class_rows(spark, run_folder)
    counts = {r["file"]: r["count"] for r in published.groupBy("file").count().collect()}
    assert counts == {"vins_premium": 30, "vins_ordinaires": 684}
    scored = MonthlyRun(spark, raw, out, "m1").ws.table("merged")
    labelled = scored.select(
        F.when(F.col("z_score") > 2, "vins_premium").otherwise("vins_ordinaires").alias("file"), "*"
    )
    assert sorted(map(str, published.collect())) == sorted(map(str, labelled.collect()))


def test_failed_gate_blocks_later_outputs(spark, raw):
    out = tempfile.mkdtemp(prefix="cellarbook-monthly-")
    with pytest.raises(GateFailure) as failure:
        monthly_revenue_run(spark, raw, out, "m2", Expectations(control_total=70568.61))
    assert str(failure.value) == "ERREUR TEST: CA total != 70568.61 €"
    rows = _rows(failure.value.results)
    assert {g for g, _ in rows} == {"tests_nettoyage", "tests_jointure", "tests_totaux"}
    run_folder = os.path.join(out, "runs", "m2")
    assert not os.path.exists(os.path.join(run_folder, "output", "rapport_chiffre_affaires"))
    assert not os.path.exists(os.path.join(run_folder, "output", "vins_premium"))


def test_run_on_raw_tables_stops_at_cleaning_gate(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cellarbook-monthly-")
    with pytest.raises(GateFailure) as failure:
        monthly_revenue_run(spark, RawExtracts.read(spark, sf_small), out, "m4")
    assert failure.value.gate == "tests_nettoyage"
    assert failure.value.results.where(F.col("gate") == "tests_nettoyage").count() == 4


def test_classification_gate_failure_keeps_report_but_not_class_files(spark, raw):
    out = tempfile.mkdtemp(prefix="cellarbook-monthly-")
    with pytest.raises(GateFailure) as failure:
        monthly_revenue_run(spark, raw, out, "m5", Expectations(premium_rows=31))
    assert str(failure.value) == "ERREUR TEST: Vins premium != 31"
    assert failure.value.results.count() == 16
    run_folder = os.path.join(out, "runs", "m5")
    assert read_report_detail(spark, os.path.join(run_folder, "output")).count() == 714
    assert not os.path.exists(os.path.join(run_folder, "output", "vins_premium"))
    assert not os.path.exists(os.path.join(run_folder, "output", "vins_ordinaires"))
    assert MonthlyRun(spark, raw, out, "m5").ws.table("merged").columns[-1] == "z_score"


def test_command_line_exit_status(spark, raw_folder):
    from cellarbook.plans.monthly import main

    folder = raw_folder
    out = tempfile.mkdtemp(prefix="cellarbook-cli-")
    assert main(["--raw-dir", folder, "--output", out, "--run-id", "c1"]) == 0
    assert main(["--raw-dir", folder, "--output", out, "--run-id", "c2", "--premium-rows", "29"]) == 1
    assert os.path.exists(os.path.join(out, "runs", "c1", "output", "vins_premium"))
    assert not os.path.exists(os.path.join(out, "runs", "c2", "output", "vins_premium"))


def test_unrecorded_outputs_go_when_a_gate_fails(spark, raw):
    """A run that stopped after publishing, before its record, and then meets a failing gate."""
    out = tempfile.mkdtemp(prefix="cellarbook-monthly-")
    folder = os.path.join(out, "runs", "m8")
    monthly_revenue_run(spark, raw, out, "m8")
    for stage in ("publish", "report"):
        os.remove(os.path.join(folder, "_stages", f"{stage}.json"))
    with pytest.raises(GateFailure):
        monthly_revenue_run(spark, raw, out, "m8", Expectations(premium_rows=31))
    assert not os.path.exists(os.path.join(folder, "output", "vins_premium"))
    report = os.path.join(folder, "output", "rapport_chiffre_affaires")
    assert len([n for n in os.listdir(report) if n.startswith("v-")]) == 1
    with pytest.raises(GateFailure):
        monthly_revenue_run(spark, raw, out, "m8", Expectations(erp_rows=1))
    ws = MonthlyRun(spark, raw, out, "m8").ws
    assert ws.exists("erp_clean") and not ws.exists("merged")
    assert not os.path.exists(report) and not os.path.exists(os.path.join(folder, "work", "vins_premium"))


def test_single_gate_command(spark, sf_small, capsys):
    from cellarbook.operators.cleaning import clean_catalog, clean_web_products
    from cellarbook.plans.quality_jobs import gate_rows, main
    from cellarbook.sources.tables import Workspace

    assert main(["tests_nettoyage", "--raw-dir", sf_small]) == 1
    assert "ERREUR TEST: Doublons dans erp_clean" in capsys.readouterr().out
    # A gate tried again with the right figures passes: its earlier rows are replaced.
    made = RawExtracts.read(spark, sf_small)
    tables = {"erp_clean": clean_catalog(made.erp).dropDuplicates(["product_id"]),
              "web_clean": clean_web_products(made.web).dropDuplicates(["id_web"])}
    figures = [tables["erp_clean"].count(), tables["web_clean"].count()]
    ws = Workspace.fresh(spark, "gate_twice")
    wrong, right = (Expectations(n, figures[1]).gates()[0] for n in (1, figures[0]))
    assert gate_rows(ws, wrong, tables).where("not passed").count() == 1
    assert gate_rows(ws, right, tables).where("passed").count() == 4
    assert ws.table("gate_results").count() == 4
