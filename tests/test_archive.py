"""Many archived runs at once: each run's gates, released files and repeated backfills."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cellarbook.operators import quality as q
from cellarbook.plans import archive_jobs
from cellarbook.plans.archive_jobs import (
    all_runs,
    audit_published,
    backfill,
    failure_causes,
    gate_results,
    published_reports,
    published_rows,
    store_stages,
    write_run_reports,
)
from cellarbook.plans.file_jobs import PREMIUM_FILE
from cellarbook.plans.quality_jobs import Expectations, gate_inputs, main
from cellarbook.plans.stages import Stages
from cellarbook.sources.csv import write_csv
from cellarbook.sources.raw import RawExtracts
from cellarbook.sources.tables import Workspace
from cellarbook.sources.workbooks import read_sheet

# A small made-up shop: six products at 10 euros and one at 100, a unit of each sold.
EXPECT = Expectations(erp_rows=7, web_rows=7, merged_rows=7, control_total=160.0, premium_rows=1)
PASS = "PASS: validation_tri_vins"


def shop(run: int, price: float = 100.0, title: str = 'Vin, "cuvée"\nnoble'):
    erp = [(run, float(p), price if p == 7 else 10.0, 1, "instock") for p in range(1, 8)]
    links = [(run, float(p), f"0{p}") for p in range(1, 8)]
    web = [(run, f"0{p}", 1.0, title, "product") for p in range(1, 8)]
    return erp + erp[:2] + [(run, None, 5.0, 1, None)], links, web


def extracts(spark, shops) -> RawExtracts:
    erp, links, web = (sum(parts, []) for parts in zip(*shops))
    return RawExtracts(
        spark.createDataFrame(erp, "run_id long, product_id double, price double, stock_quantity long, stock_status string"),
        spark.createDataFrame(links, "run_id long, product_id double, id_web string"),
        spark.createDataFrame(web, "run_id long, sku string, total_sales double, post_title string, post_type string"),
    )


@pytest.fixture(scope="module")
def raw(spark):
    """Run 1 is sound, 2 has another total, 3 sold nothing online, 4 has a price too ordinary to stand out."""
    dear, cheap = shop(2, price=101.0), shop(4, price=100.0)
    ordinary = [(r, p, 160.0 / 7 if p else price, n, s) for r, p, price, n, s in cheap[0]]
    return extracts(spark, [shop(1), dear, (shop(3)[0], [], []), (ordinary, *cheap[1:])])


def test_each_run_stands_alone(spark, raw):
    ws = Workspace.fresh(spark, "archive_test")
    got = {r[0]: tuple(r)[1:] for r in backfill(ws, raw, EXPECT).collect()}
    assert got == {
        1: (PASS, 160.0, 1, 6),
        2: ("ERREUR TEST: CA total != 160.00 €", None, None, None),
        3: ("ERREUR TEST: Volume web_clean != 7", None, None, None),
        4: ("ERREUR TEST: Vins premium != 1", 160.0, None, None),
    }
    published = published_rows(ws)
    assert {tuple(r) for r in published.groupBy("run_id", "file").count().collect()} == {
        (1, "vins_premium", 1), (1, "vins_ordinaires", 6),
    }
    row = published.where("product_id = 7").first()
    assert (row.id_web, row.nom_produit, row.price) == ("07", 'Vin, "cuvée"\nnoble', 100.0)
    detail, totals = published_reports(ws)
    assert {(r.run_id, r.CA_Total_Euros) for r in totals.collect()} == {(1, 160.0), (4, 160.0)}
    assert {tuple(r) for r in detail.groupBy("run_id").count().collect()} == {(1, 7), (4, 7)}


def test_repeated_and_split_backfills_replace_outputs(spark):
    both = extracts(spark, [shop(1), shop(2)])
    second = RawExtracts(*[df.where("run_id = 2") for df in (both.erp, both.links, both.web)])
    ws = Workspace.fresh(spark, "archive_test")
    backfill(ws, both, EXPECT)
    before = sorted(map(str, published_rows(ws).collect()))
    backfill(ws, second, EXPECT)
    assert sorted(map(str, published_rows(ws).collect())) == before
    # Run 2 now fails its gate: its files go, those of run 1 stay.
    backfill(ws, second, Expectations(7, 7, 7, 160.0, premium_rows=2))
    assert {r[0] for r in published_rows(ws).select("run_id").distinct().collect()} == {1}


def test_gates_equal_those_of_one_run(spark, raw):
    tables = store_stages(Workspace.fresh(spark, "archive_test"), raw)
    got = {(r.run_id, r.gate): r.result for r in gate_results(tables, all_runs(raw), EXPECT.gates(["run_id"])).collect()}
    for run in (1, 3):
        own = [df.where(F.col("run_id") == run).drop("run_id") for df in (raw.erp, raw.links, raw.web)]
        inputs = gate_inputs(Stages(RawExtracts(*own)))
        for gate in EXPECT.gates():
            assert got[run, gate.name] == q.verdict(gate, inputs).first().result


def test_one_gate_of_one_run_on_stored_tables(spark, raw, capsys):
    ws = Workspace.fresh(spark, "archive_test")
    store_stages(ws, raw)
    table = ["tests_totaux", "--table", f"merged={ws.location('merged')}", "--control-total", "160"]
    assert main([*table, "--run-id", "1"]) == 0
    assert main([*table, "--run-id", "2"]) == 1
    assert "ERREUR TEST: CA total != 160.00 €" in capsys.readouterr().out


def test_a_stopped_release_leaves_all_files_of_all_runs(spark, monkeypatch):
    both = extracts(spark, [shop(1), shop(2)])
    ws = Workspace.fresh(spark, "archive_test")
    backfill(ws, both, EXPECT)
    before = sorted(map(str, published_rows(ws).collect()))
    first = RawExtracts(*[df.where("run_id = 1") for df in (both.erp, both.links, both.web)])
    kept = {os.path.join(d, f) for d, _, names in os.walk(f"{ws.folder}/output") for f in names if "-" in f}
    for step in (1, 2):
        # The job ends while it writes the first, then the second of the two class folders.
        calls = []

        def stopped(rows, path, by=None):
            calls.append(path)
            if len([c for c in calls if "/output/" in c]) == step:
                raise KeyboardInterrupt
            write_csv(rows, path, by)

        with monkeypatch.context() as patch:
            patch.setattr(archive_jobs, "write_csv", stopped)
            with pytest.raises(KeyboardInterrupt):
                backfill(ws, first, Expectations(7, 7, 7, 160.0, premium_rows=1))
        assert sorted(map(str, published_rows(ws).collect())) == before
    backfill(ws, first, EXPECT)
    assert sorted(map(str, published_rows(ws).collect())) == before
    # No file of an earlier release was rewritten, moved or removed.
    assert all(os.path.exists(f) for f in kept)


def test_audit_reads_the_files_themselves(spark):
    # Run 5 has a report but no class files, run 6 nothing; the others are whole until damaged below.
    dear = [(r, p, 160.0 / 7 if p else price, n, s) for r, p, price, n, s in shop(5)[0]]
    raw = extracts(spark, [shop(i, title="") for i in (1, 2, 3, 4)] + [(dear, *shop(5)[1:]), shop(6, price=7.0)])
    ws = Workspace.fresh(spark, "archive_test")
    backfill(ws, raw, EXPECT)
    runs = all_runs(raw).union(spark.createDataFrame([(7,)], "run_id long"))

    def audit():
        return {r[0]: tuple(r)[1:] for r in audit_published(ws, runs).collect()}

    whole = (7, 160.0, 160.0, 1, 6, "complete")
    none = (None, None, None, None, None, "nothing")
    assert audit() == {i: whole for i in (1, 2, 3, 4)} | {5: (7, 160.0, 160.0, None, None, "report_only"), 6: none, 7: none}

    output = f"{ws.folder}/output"
    found = lambda text: [os.path.join(d, f) for d, _, names in os.walk(output) for f in names if text in os.path.join(d, f) and not f.startswith(".")]
    os.remove(found("chiffre_affaires-1-")[0])
    with open(found("chiffre_affaires-2-")[0], "r+b") as workbook:
        workbook.truncate(900)
    os.remove(next(f for f in found("run_id=3/") if PREMIUM_FILE in f))
    rows = next(f for f in found("run_id=4/") if PREMIUM_FILE in f)
    with open(rows) as old:
        text = old.read()
    # Made-up damage: the last row ends early.
    with open(rows, "w") as new:
        new.write(text[: len(text) // 2 + 40])
    os.remove(os.path.join(os.path.dirname(rows), f".{os.path.basename(rows)}.crc"))
    got = audit()
    assert [got[i][-1] for i in range(1, 8)] == ["inconsistent"] * 4 + ["report_only", "nothing", "nothing"]
    assert got[1][:3] == (None, None, None) and got[3][:5] == (7, 160.0, 160.0, None, 6)


def test_a_long_run_gets_several_workbooks(spark):
    merged = spark.createDataFrame(
        [(r, p, f"0{p}", "t", 1.5, 2.0, 3.0) for r, n in ((1, 20), (2, 3)) for p in range(n)],
        "run_id long, product_id int, id_web string, nom_produit string, price double, total_sales double, chiffre_affaires double",
    )
    totals = spark.createDataFrame([(1, 60.0, 20), (2, 9.0, 3), (3, 0.0, 0)], "run_id long, total double, rows long")
    folder = f"{Workspace.fresh(spark, 'archive_test').folder}/reports"
    write_run_reports(merged, totals, folder, max_rows=6)
    sheet = lambda name, columns: read_sheet(spark, folder, name, columns)
    detail = sheet("CA par Produit", [("product_id", "int"), ("id_web", "string")])
    assert sorted((r.run_id, r.product_id) for r in detail.collect()) == sorted((r.run_id, r.product_id) for r in merged.collect())
    assert detail.groupBy("file").count().agg({"count": "max"}).first()[0] <= 6
    per_run = {}
    for r in sheet("CA Global", [("CA_Total_Euros", "double")]).collect():
        per_run.setdefault(r.run_id, []).append(r.CA_Total_Euros)
    assert len(per_run.pop(1)) >= 4 and per_run == {2: [9.0], 3: [0.0]}


def test_causes_name_the_keys_behind_a_failure(spark):
    merged = [
        (1, 10, "a", None), (1, 10, "a", None), (1, 11, "a", 2.0),  # one SKU for two products, one price lost
        (2, 10, "a", 1.0),
    ]
    tables = {
        "erp_clean": spark.createDataFrame([(1, 10, 1.0), (1, 10, 2.0), (1, 11, 1.0), (2, 10, 1.0), (3, 5, 1.0), (3, 5, 2.0)], "run_id long, product_id int, price double"),
        "web_clean": spark.createDataFrame([(1, "a", 1.0), (1, "b", 1.0), (1, "b", 2.0), (2, "a", 1.0)], "run_id long, id_web string, total_sales double"),
        "merged": spark.createDataFrame(merged, "run_id long, product_id int, id_web string, chiffre_affaires double"),
    }
    failed = spark.createDataFrame([(1,), (2,), (4,)], "run_id long")
    assert sorted(map(repr, map(tuple, failure_causes(tables, failed).collect()))) == sorted(map(repr, [
        (1, "product_repeated", 10, None), (1, "sku_repeated", None, "b"), (1, "sku_not_joined", None, "b"),
        (1, "sku_shared", 10, "a"), (1, "sku_shared", 11, "a"), (1, "revenue_missing", 10, "a"),
        (2, "figures_only", None, None), (4, "figures_only", None, None),
    ]))
