"""Spark jobs that read folders of spreadsheet extracts and write spreadsheet reports.

Reading: the input is a DataFrame of files (path, content), as produced by
``spark.read.format("binaryFile")`` over a landing folder or stored in a
table. Tasks decode the workbooks that they read with ``mapInArrow``; only a table
of few stored files is dealt out to more tasks first. A workbook is never split,
so scale comes from the number of workbooks.

Writing: each task streams its partition's rows into workbooks (a new workbook
every time a sheet would pass the row limit) that stay where they are written. A
manifest, committed by Spark when every task has succeeded, names the workbooks
that count, so no file is moved and readers never see a partial report.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cellarbook.session import ship_package
from cellarbook.sources.files import filesystem, qualified
from cellarbook.sources.xlsx import MAX_SHEET_ROWS, Workbook, WorkbookError, write_workbook

# Required columns of each kind of extract, in the order they are checked, with
# the type each is read as.
EXTRACT_COLUMNS = {
    "erp": [("product_id", "double"), ("price", "double"), ("stock_quantity", "long"), ("stock_status", "string")],
    "liaison": [("product_id", "double"), ("id_web", "string")],
    "web": [("sku", "string"), ("total_sales", "double"), ("post_title", "string"), ("post_type", "string")],
}
_SPARK_TYPES = {"double": T.DoubleType(), "long": T.LongType(), "string": T.StringType()}
_ALL_COLUMNS: dict[str, str] = {}
for _cols in EXTRACT_COLUMNS.values():
    for _name, _type in _cols:
        _ALL_COLUMNS.setdefault(_name, _type)

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("kind", T.StringType()),
        T.StructField("is_file_row", T.BooleanType(), False),
        T.StructField("status", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("row_number", T.IntegerType()),
        *[T.StructField(name, _SPARK_TYPES[kind]) for name, kind in _ALL_COLUMNS.items()],
    ]
)

_KIND = re.compile(r"(?:^|/)(erp|liaison|web)/[^/]+$")


def kind_of(path: str) -> str | None:
    """Extract kind from the folder a file lies in: erp, liaison or web."""
    match = _KIND.search(path or "")
    return match.group(1) if match else None


def _typed(cell, kind: str):
    if cell is None:
        return None
    if kind == "double":
        return cell.as_double()
    if kind == "long":
        return cell.as_long()
    return cell.as_text()


def decode_file(path: str, content: bytes, strict: bool) -> Iterator[dict]:
    """Rows of one landed workbook, streamed: its typed data rows, then one file row (status, data_rows)."""
    kind = kind_of(path)
    if kind is None:
        yield {"path": path, "kind": None, "is_file_row": True, "status": "unknown kind", "data_rows": 0}
        return
    columns = EXTRACT_COLUMNS[kind]
    try:
        header, rows = Workbook(content).table()
    except (WorkbookError, KeyError, ValueError) as exc:
        if strict:
            raise WorkbookError(f"{path}: unreadable workbook ({exc})") from exc
        yield {"path": path, "kind": kind, "is_file_row": True, "status": "unreadable", "data_rows": 0}
        return
    missing = [name for name, _ in columns if name not in header]
    if missing:
        if strict:
            raise WorkbookError(f"{path}: missing column {missing[0]}")
        yield {"path": path, "kind": kind, "is_file_row": True, "status": f"missing column {missing[0]}", "data_rows": 0}
        return
    positions = [(name, header[name], typ) for name, typ in columns]
    count = 0
    for row_number, cells in rows:
        present = [cells.get(col) for _, col, _ in positions]
        if all(c is None for c in present):
            continue
        record = {"path": path, "kind": kind, "is_file_row": False, "row_number": row_number}
        for (name, _, typ), cell in zip(positions, present):
            record[name] = _typed(cell, typ)
        count += 1
        yield record
    yield {"path": path, "kind": kind, "is_file_row": True, "status": "ok", "data_rows": count}


_ARROW_TYPES = {"string": pa.string(), "boolean": pa.bool_(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
BATCH_ROWS = 8192


def _decoder(strict: bool):
    names = DECODED_SCHEMA.fieldNames()
    arrow_schema = pa.schema([pa.field(f.name, _ARROW_TYPES[f.dataType.simpleString()]) for f in DECODED_SCHEMA.fields])

    def to_batch(chunk: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: [r.get(n) for r in chunk] for n in names}, schema=arrow_schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                chunk: list[dict] = []
                for record in decode_file(path, contents[i].as_py(), strict):
                    chunk.append(record)
                    if len(chunk) == BATCH_ROWS:
                        yield to_batch(chunk)
                        chunk = []
                if chunk:
                    yield to_batch(chunk)

    return decode


def file_tasks(spark: SparkSession) -> int:
    """Tasks that share the files: the session's shuffle partitions, sized to the data and not to the cores."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def decoding_tasks(files: DataFrame) -> int:
    """Tasks to deal the workbooks of ``files`` out to before decoding; 0 to leave them where they are read.

    A table stored in at least as many files as the cluster has cores is read by
    enough tasks, so its workbooks need no shuffle. A smaller one, or rows that come
    from no file, would keep most cores idle.
    """
    spark = files.sparkSession
    return 0 if len(files.inputFiles()) >= spark.sparkContext.defaultParallelism else file_tasks(spark)


def _dealt_out(files: DataFrame, tasks: int | None) -> DataFrame:
    rows = files.select("path", "content")
    tasks = decoding_tasks(files) if tasks is None else tasks
    return rows.repartition(tasks, "path") if tasks else rows


def decode_workbooks(files: DataFrame, strict: bool = False, tasks: int | None = None) -> DataFrame:
    """Decode every workbook of ``files`` (path, content) into file rows and typed data rows.

    With ``strict`` a file lacking a required column (or not a workbook) ends
    the job with an error naming the file; otherwise it gets a status row. Files
    are dealt out to ``tasks`` tasks, by default as many as ``decoding_tasks`` says;
    0 leaves them as they are read, which suits a folder, where Spark fills its
    partitions by file size.
    """
    ship_package(files.sparkSession)
    return _dealt_out(files, tasks).mapInArrow(_decoder(strict), DECODED_SCHEMA)


AUDIT_SCHEMA = (
    "path string, column_name string, status string, number_cells long, text_cells long, boolean_cells long,"
    " error_cells long, formula_cells long, distinct_values long"
)
_COUNTED = {"n": "number_cells", "s": "text_cells", "b": "boolean_cells", "e": "error_cells"}


def audit_file(path: str, content: bytes) -> list[dict]:
    """One record per required column of a workbook: its status and how many cells of each kind it holds.

    The status is 'unreadable' for a damaged file, 'missing' without the
    header, else 'ok'; only 'ok' columns have counts. A file outside the three
    extract folders has no required columns.
    """
    counts = dict.fromkeys([*_COUNTED.values(), "formula_cells", "distinct_values"], 0)
    names = [name for name, _ in EXTRACT_COLUMNS.get(kind_of(path), [])]
    records = {name: {"path": path, "column_name": name, "status": "unreadable", **counts} for name in names}
    try:
        header, rows = Workbook(content).table()
    except WorkbookError:
        return list(records.values())
    values: dict[str, set[str]] = {name: set() for name in names if name in header}
    for name, record in records.items():
        record["status"] = "ok" if name in values else "missing"
    for _, cells in rows:
        for name, seen in values.items():
            cell = cells.get(header[name])
            if cell is None:
                continue
            records[name][_COUNTED[cell.kind]] += 1
            records[name]["formula_cells"] += cell.formula
            if cell.kind in "ns":
                seen.add(cell.as_text())
    for name, seen in values.items():
        records[name]["distinct_values"] = len(seen)
    return list(records.values())


def audit_workbooks(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """``audit_file`` of every workbook of ``files`` (path, content), in tasks; a damaged file ends nothing.

    ``tasks`` is that of ``decode_workbooks``.
    """
    ship_package(files.sparkSession)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                records = audit_file(path.as_py(), content.as_py())
                if records:
                    yield pa.RecordBatch.from_pylist(records)

    return _dealt_out(files, tasks).mapInArrow(audit, AUDIT_SCHEMA)


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The workbooks under a landing folder, as (path, modification_time, length, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .withColumnRenamed("modificationTime", "modification_time")
    )


def raw_rows(decoded: DataFrame, kind: str) -> DataFrame:
    """Data rows of accepted files of one kind, in the raw extract's columns plus their file path."""
    columns = [name for name, _ in EXTRACT_COLUMNS[kind]]
    return decoded.where(~F.col("is_file_row") & (F.col("kind") == kind)).select(*columns, "path")


def ingest_log(decoded: DataFrame) -> DataFrame:
    """One row per file: path, kind, status, data_rows (0 when rejected)."""
    return decoded.where(F.col("is_file_row")).select("path", "kind", "status", "data_rows")


# ---- writing and reading reports --------------------------------------------

MANIFEST = "_manifest"


def _report_writer(folder: str, detail_sheet: str, summary_sheet: str, detail: list[str], summary: list[str], by: list[str], prefix: str, max_rows: int):
    """A function for tasks: rows (by, detail, summary columns) to workbooks, giving one manifest row for each."""

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = filesystem(folder)
        fs.create_dir(root, recursive=True)
        first, last = len(by), len(by) + len(detail)
        for key, rows in groupby(values(batches), key=lambda row: row[:first]):
            for row in rows:
                # Named anew in each attempt: only files of the attempt that counts are in the manifest.
                name = "-".join([prefix, *map(str, key), uuid.uuid4().hex[:12]]) + ".xlsx"
                sheet = islice(chain([row], rows), max_rows)
                details = (r[first:last] for r in sheet if any(v is not None for v in r[first:last]))
                with fs.open_output_stream(f"{root}/{name}") as out:
                    write_workbook(out, [(detail_sheet, detail, details), (summary_sheet, summary, [row[last:]])])
                yield pa.RecordBatch.from_pylist([dict(zip(by, key)) | {"file": name}])

    return write


def write_workbooks(
    df: DataFrame,
    folder: str,
    detail_sheet: str,
    summary_sheet: str,
    summary: dict,
    prefix: str = "part",
    max_rows: int = MAX_SHEET_ROWS - 1,
    by: str | None = None,
    detail: list[str] | None = None,
) -> None:
    """Write ``df`` as workbooks into the new folder ``folder``, each with a detail and a summary sheet.

    ``detail`` names the columns of the detail sheet, by default all but ``by``.
    ``summary`` maps the summary sheet's headers to values. With ``by``, every
    value of that column gets workbooks of its own, and summary values may be
    columns that are constant within it; the rows must then be sorted by it within
    partitions. A row whose detail is all null only makes sure that there is a
    workbook. Tasks write the files where they stay; the manifest, which Spark
    commits as a whole, names those that count.
    """
    spark = df.sparkSession
    ship_package(spark)
    keys = [by] if by else []
    if not by and df.isEmpty():
        df = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema])
    detail = detail or [c for c in df.columns if c not in keys]
    figures = [v if isinstance(v, Column) else F.lit(v) for v in summary.values()]
    rows = df.select(*keys, *detail, *[v.alias(f"_summary_{i}") for i, v in enumerate(figures)])
    write = _report_writer(
        qualified(folder), detail_sheet, summary_sheet, detail, list(summary), keys, prefix, min(max_rows, MAX_SHEET_ROWS - 1)
    )
    schema = T.StructType([*[df.schema[k] for k in keys], T.StructField("file", T.StringType())])
    rows.mapInArrow(write, schema).write.parquet(f"{folder}/{MANIFEST}")


SHEET_SCHEMA_TYPES = {"double": T.DoubleType(), "long": T.LongType(), "int": T.IntegerType(), "string": T.StringType()}


def read_sheet(
    spark: SparkSession, folder: str, sheet: str, columns: list[tuple[str, str]], damaged_ok: bool = False
) -> DataFrame:
    """Rows of the named sheet of every workbook that ``write_workbooks`` left in ``folder``.

    Columns: those that the workbooks were divided by, file, row_number, then
    ``columns``, matched by header. Only file names are dealt out to tasks, which
    open the files themselves. With ``damaged_ok`` a missing or damaged workbook gives
    one row with a null row_number; else it ends the job.
    """
    files = spark.read.parquet(f"{folder}/{MANIFEST}")
    schema = T.StructType(
        [*files.schema.fields, T.StructField("row_number", T.IntegerType())]
        + [T.StructField(n, SHEET_SCHEMA_TYPES[t]) for n, t in columns]
    )
    arrow_schema = to_arrow_schema(schema)
    names, root = schema.fieldNames(), qualified(folder)

    def to_batch(records: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([r[j] for r in records], type=arrow_schema.field(j).type) for j in range(len(names))],
            schema=arrow_schema,
        )

    def rows_of(name: str) -> Iterator[tuple]:
        fs, place = filesystem(root)
        with fs.open_input_stream(f"{place}/{name}") as stored:
            header, rows = Workbook(stored.read()).table(sheet)
        missing = [n for n, _ in columns if n not in header]
        if missing:
            raise WorkbookError(f"{name}: missing column {missing[0]}")
        for row_number, cells in rows:
            values = [cells.get(header[n]) for n, _ in columns]
            if any(v is not None for v in values):
                yield row_number, *[_typed(v, "long" if t == "int" else t) for v, (_, t) in zip(values, columns)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for record in batch.to_pylist():
                own = tuple(record.values())
                try:
                    rows = rows_of(record["file"])
                    while chunk := [(*own, *row) for row in islice(rows, BATCH_ROWS)]:
                        yield to_batch(chunk)
                except (OSError, WorkbookError, KeyError, ValueError):
                    if not damaged_ok:
                        raise
                    yield to_batch([(*own, *[None] * (len(names) - len(own)))])

    ship_package(spark)
    return files.repartition(file_tasks(spark), "file").mapInArrow(decode, schema)
