"""Sources and sinks: CSV round trips, workbook decoding and writing, named tables."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cellarbook.sources.csv import WEB_CLEAN_SCHEMA, read_csv, write_csv
from cellarbook.sources.tables import TableExistsError, Workspace
from cellarbook.sources.workbooks import (
    audit_workbooks,
    decode_workbooks,
    ingest_log,
    raw_rows,
    read_sheet,
    write_workbooks,
)
from cellarbook.sources.xlsx import Workbook, number_text, write_workbook

# Made-up titles covering quoting, line breaks, accents, decomposed Unicode and blanks.
TRICKY_ROWS = [
    ("007", 1.0, 'Rosé, "été"', "product"),
    ("0042", None, "Line one\nline two", "product"),
    ("12345.0", 2.0, "  doubled  blanks ", "product"),
    (" 12345", 3.0, "Cuvée", "product"),
    ("VB-1", 4.0, "", "product"),
    ("VB-2", 5.0, None, "product"),
    ("Œ", -1.0, "Weißburgunder Spätlese", "product"),
]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame(TRICKY_ROWS, WEB_CLEAN_SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="cellarbook-csv-"), "out")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, WEB_CLEAN_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY_ROWS, key=str)
    write_csv(df.limit(2), path)
    assert read_csv(spark, path, WEB_CLEAN_SCHEMA).count() == 2


def test_csv_header_and_quoting(spark):
    df = spark.createDataFrame([("a,b", 'x"y', "")], "c1 string, c2 string, c3 string")
    path = os.path.join(tempfile.mkdtemp(prefix="cellarbook-csv-"), "out")
    write_csv(df.coalesce(1), path)
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    text = open(os.path.join(path, part), encoding="utf-8").read()
    assert text == 'c1,c2,c3\n"a,b","x""y",""\n'


def _hand_written_workbook(first_sheet_xml: str, shared: list[str]) -> bytes:
    """A workbook whose data sheet is listed first but stored as the second part."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sst = "".join(f'<si><t xml:space="preserve">{s}</t></si>' for s in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "_rels/.rels",
            f'<Relationships xmlns="{pkg}"><Relationship Id="rId1" Type="x" Target="xl/workbook.xml"/></Relationships>',
        )
        z.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            '<sheet name="Export" sheetId="1" r:id="rId2"/><sheet name="Notes" sheetId="2" r:id="rId1"/>'
            "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{pkg}">'
            '<Relationship Id="rId1" Type="ws" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Type="ws" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="rId3" Type="ss" Target="sharedStrings.xml"/></Relationships>',
        )
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c>'
            "</row></sheetData></worksheet>",
        )
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData>{first_sheet_xml}</sheetData></worksheet>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">{sst}</sst>')
    return buf.getvalue()


ERP_SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
    '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>5</v></c></row>'
    '<row r="2"><c r="A2"><v>1355.0</v></c><c r="B2"><v>10.81</v></c><c r="C2"><v>36</v></c><c r="D2" t="s"><v>4</v></c></row>'
    '<row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="D3" t="inlineStr"><is><t xml:space="preserve"> InStock </t></is></c></row>'
    '<row r="5"><c r="B5"><f>1+1</f><v>2.5</v></c><c r="E5"><v>7</v></c></row>'
    '<row r="6"><c r="E6"><v>1</v></c></row>'
    '<row r="7"><c r="D7"><v>20150</v></c><c r="A7" t="str"><v>12</v></c></row>'
)


def test_workbook_decoding_rules():
    content = _hand_written_workbook(
        ERP_SHEET, ["product_id", "price", "stock_quantity", "stock_status", "instock", "onsale_web"]
    )
    header, rows = Workbook(content).table()
    assert list(header)[:4] == ["product_id", "price", "stock_quantity", "stock_status"]
    rows = list(rows)
    assert [r for r, _ in rows] == [2, 3, 5, 6, 7]
    assert rows[1][1][0].kind == "e"
    assert rows[1][1][3].as_text() == " InStock "
    assert rows[2][1][1].as_double() == 2.5
    assert rows[4][1][3].as_text() == "20150"
    assert number_text(20150.0) == "20150" and number_text(10.81) == "10.81"


def test_decode_workbooks_ingest_and_reject(spark):
    good = _hand_written_workbook(
        ERP_SHEET, ["product_id", "price", "stock_quantity", "stock_status", "instock", "onsale_web"]
    )
    missing = _hand_written_workbook(
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row><row r="2"><c r="A2"><v>1</v></c></row>', ["product_id"]
    )
    files = spark.createDataFrame(
        [("landing/erp/erp_a.xlsx", bytearray(good)), ("landing/liaison/liaison_b.xlsx", bytearray(missing))],
        "path string, content binary",
    )
    decoded = decode_workbooks(files)
    log = {r["path"]: (r["kind"], r["status"], r["data_rows"]) for r in ingest_log(decoded).collect()}
    assert log == {
        "landing/erp/erp_a.xlsx": ("erp", "ok", 4),
        "landing/liaison/liaison_b.xlsx": ("liaison", "missing column id_web", 0),
    }
    erp = sorted(raw_rows(decoded, "erp").collect(), key=lambda r: str(tuple(r)))
    got = sorted(str((r["product_id"], r["price"], r["stock_quantity"], r["stock_status"])) for r in erp)
    assert got == sorted(
        str(t)
        for t in [
            (12.0, None, None, "20150"),
            (1355.0, 10.81, 36, "instock"),
            (None, 2.5, None, None),
            (None, None, None, " InStock "),
        ]
    )
    assert raw_rows(decoded, "liaison").count() == 0
    with pytest.raises(PySparkException, match="missing column id_web"):
        decode_workbooks(files, strict=True).collect()


def test_workbook_write_and_read_back(spark):
    rows = [(1, "007", 'Rosé, "été"', 10.5, None, 1e7), (2, None, "a\nb", None, 2.0, -0.1)]
    df = spark.createDataFrame(rows * 5, "a int, b string, c string, d double, e double, f double")
    folder = os.path.join(tempfile.mkdtemp(prefix="cellarbook-xlsx-"), "report")
    write_workbooks(df.repartition(2), folder, "Detail", "Total", {"Total": 3.25}, max_rows=4)
    files = [f for f in os.listdir(folder) if f.endswith(".xlsx")]
    assert len(files) >= 3
    back = read_sheet(spark, folder, "Detail", [("a", "int"), ("b", "string"), ("c", "string"),
                                                  ("d", "double"), ("e", "double"), ("f", "double")])
    got = sorted((str(tuple(r)[2:]) for r in back.collect()))
    assert got == sorted(str(r) for r in rows * 5)
    totals = read_sheet(spark, folder, "Total", [("Total", "double")]).select("Total").distinct().collect()
    assert [r[0] for r in totals] == [3.25]


def test_empty_report_has_headers_and_total(spark):
    df = spark.createDataFrame([], "a int, b string")
    folder = os.path.join(tempfile.mkdtemp(prefix="cellarbook-xlsx-"), "report")
    write_workbooks(df, folder, "Detail", "Total", {"Total": 0.0})
    files = [f for f in os.listdir(folder) if f.endswith(".xlsx")]
    assert len(files) == 1
    wb = Workbook(open(os.path.join(folder, files[0]), "rb").read())
    header, rows = wb.table("Detail")
    assert list(header) == ["a", "b"] and list(rows) == []
    header, rows = wb.table("Total")
    assert list(header) == ["Total"] and [c[0].as_double() for _, c in rows] == [0.0]


def test_workspace_create_refuses_existing_and_replace_swaps(spark):
    ws = Workspace.fresh(spark, "t")
    ws.create("t1", spark.createDataFrame([(1,)], "a int"))
    with pytest.raises(TableExistsError):
        ws.create("t1", spark.createDataFrame([("x",)], "b string"))
    assert ws.table("t1").collect()[0][0] == 1
    ws.replace("t1", lambda df: df.withColumn("b", F.col("a") * 2))
    assert [tuple(r) for r in ws.table("t1").collect()] == [(1, 2)]
    ws.replace("t1", lambda df: df.withColumn("b", F.col("a") * 2).drop("b").withColumn("b", F.col("a") * 2))
    assert ws.table("t1").columns == ["a", "b"]


def test_landing_folder_reads_like_the_landing_table(spark, sf_mid):
    from cellarbook.plans.monthly import raw_from_landing
    from cellarbook.sources.workbooks import landing_files

    table = spark.read.parquet(os.path.join(sf_mid, "landing_workbooks.parquet"))
    landing = tempfile.mkdtemp(prefix="cellarbook-landing-")
    for row in table.select("path", "content").collect():
        target = os.path.join(landing, row["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(row["content"])
    files = landing_files(spark, landing)
    assert files.count() == table.count()
    from_table = decode_workbooks(table)
    raw = raw_from_landing(spark, landing, output := tempfile.mkdtemp(prefix="cellarbook-landed-"))
    for kind, df in (("erp", raw.erp), ("liaison", raw.links), ("web", raw.web)):
        assert sorted(map(str, df.collect())) == sorted(map(str, raw_rows(from_table, kind).drop("path").collect()))
    # Landed files that have not changed are not decoded again.
    assert raw_from_landing(spark, landing, output).erp.inputFiles() == raw.erp.inputFiles()
    assert len(os.listdir(os.path.join(output, "landed"))) == 1


def test_workbooks_of_many_stored_files_are_decoded_where_they_are_read(spark, sf_mid):
    few = spark.read.parquet(os.path.join(sf_mid, "landing_workbooks.parquet"))
    path = os.path.join(tempfile.mkdtemp(prefix="cellarbook-inbox-"), "table")
    few.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(path)
    many = spark.read.parquet(path)
    for work in (decode_workbooks, audit_workbooks):
        shuffles = ["Exchange" in work(files)._jdf.queryExecution().toString() for files in (few, many)]
        assert shuffles == [True, False]
        assert sorted(map(str, work(few).collect())) == sorted(map(str, work(many).collect()))


def test_workbook_ingest_is_idempotent(spark, sf_mid):
    from cellarbook.plans.file_jobs import ingest_workbooks

    files = spark.read.parquet(os.path.join(sf_mid, "landing_workbooks.parquet"))
    ws = Workspace.fresh(spark, "ingest_test")
    first = sorted(map(str, ingest_workbooks(ws, files).collect()))
    counts = {t: ws.table(t).count() for t in ("raw_erp", "raw_liaison", "raw_web")}
    assert all(counts.values())
    # A run that stopped after appending rows but before its log: drop the log and ingest again.
    ws.drop("ingest_log")
    second = sorted(map(str, ingest_workbooks(ws, files).collect()))
    third = sorted(map(str, ingest_workbooks(ws, files).collect()))
    assert first == second == third
    assert {t: ws.table(t).count() for t in counts} == counts


def test_failed_replacement_keeps_old_table(spark):
    ws = Workspace.fresh(spark, "t")
    ws.save("t2", spark.createDataFrame([(1, "a"), (2, "b")], "a int, b string"))

    def broken(df):
        # The new version fails while it is being written.
        return df.withColumn("c", F.when(F.col("a") == 2, F.raise_error(F.lit("boom"))).otherwise(F.lit(1)))

    with pytest.raises(PySparkException):
        ws.replace("t2", broken)
    assert ws.table("t2").columns == ["a", "b"]
    assert sorted(tuple(r) for r in ws.table("t2").collect()) == [(1, "a"), (2, "b")]


def test_replacement_switches_in_one_call(spark, monkeypatch):
    """A job stopped right before the switch leaves the old table readable under its name."""
    ws = Workspace.fresh(spark, "switch")
    ws.save("t", spark.range(3))

    def stopped(*_args, **_kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Workspace, "point", stopped)
        with pytest.raises(KeyboardInterrupt):
            ws.save("t", spark.range(5).toDF("other"))
    assert ws.table("t").columns == ["id"] and ws.table("t").count() == 3
    ws.save("t", spark.range(5).toDF("other"))
    assert ws.table("t").columns == ["other"] and ws.table("t").count() == 5


def _workbook(header, rows) -> bytes:
    out = io.BytesIO()
    write_workbook(out, [("Export", header, iter(rows))])
    return out.getvalue()


def _with_cut_sheet(content: bytes) -> bytes:
    """The same archive with a data sheet that ends halfway."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            part = old.read(name)
            new.writestr(name, part[: len(part) // 2] if "worksheets" in name else part)
    return out.getvalue()


@pytest.mark.parametrize("text", ["a\r\nb", "tab\tand\x0bmore\x01", "_x000D_", "_x005F_x000D_", " _x 1 ", "￿", "é\n"])
def test_workbook_text_is_exact(text):
    _, rows = Workbook(_workbook(["t"], [(text,)])).table()
    assert [cells[0].value for _, cells in rows] == [text]


def _with_unknown_string(content: bytes) -> bytes:
    """The same archive with a cell that names a shared string the workbook lacks."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as old, zipfile.ZipFile(out, "w") as new:
        for name in old.namelist():
            cell = b'<row r="9999"><c r="B9999" t="s"><v>7</v></c></row></sheetData>'
            new.writestr(name, old.read(name).replace(b"</sheetData>", cell))
    return out.getvalue()


def test_damaged_workbooks_give_a_status_and_no_rows(spark):
    whole = _workbook(["product_id", "id_web"], [(float(i), f"w{i}") for i in range(500)])
    files = {"whole": whole, "cut_off": whole[: len(whole) // 2], "cut_sheet": _with_cut_sheet(whole), "empty": b""}
    files["unknown_string"] = _with_unknown_string(whole)
    landed = spark.createDataFrame(
        [(f"landing/liaison/{name}.xlsx", content) for name, content in files.items()], "path string, content binary"
    )
    decoded = decode_workbooks(landed)
    log = {r.path.split("/")[-1]: (r.status, r.data_rows) for r in ingest_log(decoded).collect()}
    assert log == {
        "whole.xlsx": ("ok", 500),
        "cut_off.xlsx": ("unreadable", 0),
        "cut_sheet.xlsx": ("unreadable", 0),
        "unknown_string.xlsx": ("unreadable", 0),
        "empty.xlsx": ("unreadable", 0),
    }
    assert raw_rows(decoded, "liaison").count() == 500


def test_cell_audit_counts_by_stored_type(spark):
    rows = [(1.0, 20150), (2.0, "20150"), (None, "x "), (True, "x"), (float("nan"), None)]
    whole = _workbook(["product_id", "id_web"], rows)
    files = [
        ("landing/liaison/a.xlsx", whole),
        ("landing/liaison/b.xlsx", _with_cut_sheet(whole)),
        ("landing/liaison/c.xlsx", _workbook(["product_id", "ID_WEB"], rows)),
        ("landing/other/d.xlsx", whole),
    ]
    got = {
        (r.path[-6], r.column_name): tuple(r)[2:]
        for r in audit_workbooks(spark.createDataFrame(files, "path string, content binary")).collect()
    }
    none = (0, 0, 0, 0, 0, 0)
    assert got == {
        ("a", "product_id"): ("ok", 2, 0, 1, 1, 0, 2),
        ("a", "id_web"): ("ok", 1, 3, 0, 0, 0, 3),
        ("b", "product_id"): ("unreadable", *none),
        ("b", "id_web"): ("unreadable", *none),
        ("c", "product_id"): ("ok", 2, 0, 1, 1, 0, 2),
        ("c", "id_web"): ("missing", *none),
    }
