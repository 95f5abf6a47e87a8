"""Office Open XML spreadsheet (.xlsx) encoding and decoding of one workbook.

A workbook is a zip archive of XML parts. Only what tabular extracts use is
handled: the sheet list and its relationships, shared and inline strings,
numbers, booleans, error cells and cached formula results. Sheets are parsed
incrementally, so a large sheet never sits in memory as a tree. These are
plain per-file helpers; the Spark jobs in ``cellarbook.sources.workbooks``
run them on the executors, one task per group of files.
"""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree as ET
from xml.parsers import expat
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Rows a sheet can hold, header included.
MAX_SHEET_ROWS = 1_048_576

_M = f"{{{MAIN_NS}}}"
# Characters that XML cannot hold or changes are stored as _xHHHH_, and so is the
# underscore of a text that already looks like that.
_TO_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
# What reading a damaged archive or sheet can raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, KeyError, ET.ParseError, expat.ExpatError)
_CELL_REF = re.compile(r"([A-Z]+)(\d*)")


class WorkbookError(ValueError):
    """A workbook that cannot be read as a table."""


@dataclass(frozen=True)
class Cell:
    """A present cell: kind 'n' number, 's' text, 'b' boolean, 'e' error.

    ``formula`` tells that the value is the stored result of a formula.
    """

    kind: str
    value: object
    formula: bool = False

    def as_double(self) -> float | None:
        if self.kind == "n":
            return float(self.value)
        if self.kind == "b":
            return 1.0 if self.value else 0.0
        if self.kind == "s":
            try:
                return float(str(self.value).strip())
            except ValueError:
                return None
        return None

    def as_long(self) -> int | None:
        number = self.as_double()
        if number is None or math.isnan(number) or math.isinf(number):
            return None
        return int(round(number))

    def as_text(self) -> str | None:
        if self.kind == "s":
            return str(self.value)
        if self.kind == "n":
            return number_text(float(self.value))
        if self.kind == "b":
            return "TRUE" if self.value else "FALSE"
        return None


def number_text(value: float) -> str:
    """Shortest decimal form of a number; whole numbers without a trailing '.0'."""
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return repr(value)


def column_index(letters: str) -> int:
    """0-based column index of a column name such as 'A' or 'AB'."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def column_letters(index: int) -> str:
    """Column name of a 0-based column index."""
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _text_of(element: ET.Element) -> str:
    """Text of a shared or inline string: its <t> runs; phonetic guides (<rPh>) are skipped."""
    parts = []
    for child in element:
        if child.tag == f"{_M}t":
            parts.append(child.text or "")
        elif child.tag == f"{_M}r":
            parts.extend(t.text or "" for t in child.findall(f"{_M}t"))
    return unescape_text("".join(parts))


def escape_text(text: str) -> str:
    """Text as a sheet stores it, before XML escaping."""
    return _TO_ESCAPE.sub(lambda m: f"_x{ord(m.group()):04X}_", text)


def unescape_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text) if "_x" in text else text


def _relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    folder, name = posixpath.split(part)
    rels_name = posixpath.join(folder, "_rels", name + ".rels")
    if rels_name not in archive.namelist():
        return {}
    root = ET.fromstring(archive.read(rels_name))
    out = {}
    for rel in root.findall(f"{{{PKG_REL_NS}}}Relationship"):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = resolved
    return out


class Workbook:
    """Read access to the sheets of one workbook held in memory."""

    def __init__(self, content: bytes):
        try:
            self.archive = zipfile.ZipFile(io.BytesIO(content))
            self._read_sheet_list()
        except _DAMAGE as exc:
            raise WorkbookError(f"damaged archive: {exc}") from exc

    def _read_sheet_list(self) -> None:
        self.workbook_part = self._main_part()
        root = ET.fromstring(self.archive.read(self.workbook_part))
        rels = _relationships(self.archive, self.workbook_part)
        self.sheets: list[tuple[str, str]] = []
        for sheet in root.iter(f"{_M}sheet"):
            rid = sheet.get(f"{{{REL_NS}}}id")
            if rid in rels:
                self.sheets.append((sheet.get("name"), rels[rid]))
        self._shared: list[str] | None = None
        self._shared_part = next(
            (t for t in rels.values() if t.endswith("sharedStrings.xml")), None
        )

    def _main_part(self) -> str:
        rels = _relationships(self.archive, "")
        for target in rels.values():
            if target.endswith(".xml") and "workbook" in posixpath.basename(target):
                return target
        if "xl/workbook.xml" in self.archive.namelist():
            return "xl/workbook.xml"
        raise WorkbookError("no workbook part")

    @property
    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if self._shared_part and self._shared_part in self.archive.namelist():
                with self.archive.open(self._shared_part) as fh:
                    for _, elem in ET.iterparse(fh):
                        if elem.tag == f"{_M}si":
                            self._shared.append(_text_of(elem))
                            elem.clear()
        return self._shared

    def sheet_part(self, name: str | None = None) -> str:
        """Part of the named sheet, or of the first sheet in the workbook's sheet list."""
        if not self.sheets:
            raise WorkbookError("workbook lists no sheet")
        if name is None:
            return self.sheets[0][1]
        for sheet_name, part in self.sheets:
            if sheet_name == name:
                return part
        raise WorkbookError(f"no sheet named {name!r}")

    def check(self, sheet: str | None = None) -> None:
        """Raise WorkbookError unless the sheet and the shared strings are whole, well-formed XML.

        Cells that name a shared string which the workbook lacks are damage too.
        """
        kind, number, highest = None, "", -1

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal kind, number
            if tag.rpartition(":")[2] == "c":
                kind = attributes.get("t")
            number = ""

        def end(tag: str) -> None:
            nonlocal highest
            if kind == "s" and tag.rpartition(":")[2] == "v":
                highest = max(highest, int(number))

        def text(piece: str) -> None:
            nonlocal number
            if kind == "s":
                number += piece

        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text
        try:
            with self.archive.open(self.sheet_part(sheet)) as fh:
                parser.ParseFile(fh)
            if highest >= len(self.shared_strings):
                raise ValueError(f"no shared string {highest}")
        except (*_DAMAGE, ValueError) as exc:
            raise WorkbookError(f"damaged sheet: {exc}") from exc

    def rows(self, sheet: str | None = None) -> Iterator[tuple[int, dict[int, Cell]]]:
        """(row number, {column index: cell}) for each stored row; blank cells are absent."""
        part = self.sheet_part(sheet)
        last_row = 0
        with self.archive.open(part) as fh:
            for _, elem in ET.iterparse(fh):
                if elem.tag != f"{_M}row":
                    continue
                row_number = int(elem.get("r") or last_row + 1)
                last_row = row_number
                cells: dict[int, Cell] = {}
                last_col = -1
                for c in elem.findall(f"{_M}c"):
                    ref = c.get("r")
                    col = column_index(_CELL_REF.match(ref).group(1)) if ref else last_col + 1
                    last_col = col
                    cell = self._cell(c)
                    if cell is not None:
                        cells[col] = cell
                yield row_number, cells
                elem.clear()

    def _cell(self, c: ET.Element) -> Cell | None:
        formula = c.find(f"{_M}f") is not None
        kind = c.get("t", "n")
        v = c.find(f"{_M}v")
        text = v.text if v is not None else None
        if kind == "inlineStr":
            inline = c.find(f"{_M}is")
            return Cell("s", _text_of(inline), formula) if inline is not None else None
        if text is None:
            return None
        if kind == "s":
            return Cell("s", self.shared_strings[int(text)], formula)
        if kind in ("str", "d"):
            return Cell("s", unescape_text(text), formula)
        if kind == "b":
            return Cell("b", text.strip() == "1", formula)
        if kind == "e":
            return Cell("e", text, formula)
        try:
            return Cell("n", float(text), formula)
        except ValueError:
            return Cell("s", text, formula)

    def table(self, sheet: str | None = None) -> tuple[dict[str, int], Iterator[tuple[int, dict[int, Cell]]]]:
        """Header names (row 1, text as stored) to column index, and an iterator of the later rows.

        The sheet is checked first, so a damaged one gives an error and no rows.
        """
        self.check(sheet)
        rows = self.rows(sheet)
        header: dict[str, int] = {}
        for row_number, cells in rows:
            if row_number == 1:
                for col, cell in sorted(cells.items()):
                    name = cell.as_text()
                    if name is not None and name not in header:
                        header[name] = col
                break
            # Row 1 absent: no header.
            return header, _chain([(row_number, cells)], rows)
        return header, rows


def _chain(first: list, rest: Iterator) -> Iterator:
    yield from first
    yield from rest


# ---- writing ---------------------------------------------------------------

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    "{sheets}</Types>"
)
_SHEET_TYPE = (
    '<Override PartName="/xl/worksheets/sheet{n}.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
    f'<Relationships xmlns="{PKG_REL_NS}">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>'
)


def _cell_xml(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        if isinstance(value, float) and (math.isnan(value) or math.isinf(value)):
            return f'<c r="{ref}" t="e"><v>#NUM!</v></c>'
        return f'<c r="{ref}"><v>{number_text(float(value)) if isinstance(value, float) else value}</v></c>'
    text = escape(escape_text(str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row_xml(row_number: int, values: Iterable) -> str:
    cells = "".join(_cell_xml(f"{column_letters(i)}{row_number}", v) for i, v in enumerate(values))
    return f'<row r="{row_number}">{cells}</row>'


def write_workbook(out, sheets: list[tuple[str, list[str], Iterable[tuple]]]) -> int:
    """Stream a workbook to the binary file object ``out``.

    ``sheets`` holds (sheet name, header, rows) in order; rows are consumed
    lazily and written as they come. Returns the number of data rows written.
    """
    written = 0
    with zipfile.ZipFile(out, "w", compression=zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "[Content_Types].xml",
            _CONTENT_TYPES.format(sheets="".join(_SHEET_TYPE.format(n=i + 1) for i in range(len(sheets)))),
        )
        archive.writestr("_rels/.rels", _ROOT_RELS)
        sheet_list = "".join(
            f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _, _) in enumerate(sheets)
        )
        archive.writestr(
            "xl/workbook.xml",
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{REL_NS}"><sheets>{sheet_list}</sheets></workbook>',
        )
        rels = "".join(
            f'<Relationship Id="rId{i + 1}" '
            'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            f'Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(sheets))
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<Relationships xmlns="{PKG_REL_NS}">{rels}</Relationships>',
        )
        for i, (_, header, rows) in enumerate(sheets):
            with archive.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as fh:
                fh.write(
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n<worksheet xmlns="{MAIN_NS}"><sheetData>'.encode()
                )
                fh.write(_row_xml(1, header).encode())
                buffer = []
                for n, row in enumerate(rows, start=2):
                    if n > MAX_SHEET_ROWS:
                        raise WorkbookError("sheet row limit exceeded")
                    buffer.append(_row_xml(n, row))
                    written += 1
                    if len(buffer) >= 1024:
                        fh.write("".join(buffer).encode())
                        buffer.clear()
                if buffer:
                    fh.write("".join(buffer).encode())
                fh.write(b"</sheetData></worksheet>")
    return written
