"""Build and read XLSX workbooks in pure Python, independently of the code under test."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from string import ascii_uppercase
from xml.dom import minidom
from xml.sax.saxutils import escape
from casetally.sources.tables import COLUMN_TYPES

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Cell styles 0 to 3: general, built-in date, custom date and custom number.
_STYLES = """<numFmts><numFmt numFmtId="164" formatCode="[$-416]DD/MM/YYYY"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;dias&quot;"/></numFmts>
<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""

_COMMON_COLUMNS = ["case_id", "entry_ts", "phase", "team", "assignee"]
KIND_COLUMNS = {
    "backlog_curr": [*_COMMON_COLUMNS, "filing_no"],
    "backlog_prev": [
        *_COMMON_COLUMNS,
        "filing_no",
        "portfolio",
        "request_type",
        "due_date",
    ],
    "work_plan": [
        *_COMMON_COLUMNS,
        "portfolio",
        "request_type",
        "due_date",
        "demand_type",
        "plan_date",
    ],
    "follow_ups": [*_COMMON_COLUMNS, "portfolio"],
}


def build_xlsx_package(
    sheet_data: str, shared_strings: str = "", workbook_settings: str = ""
) -> bytes:
    """Build a workbook from XML fragments. Its first sheet is ``sheet2.xml``; the other is a dummy."""
    parts = {
        "_rels/.rels": _links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{workbook_settings}<sheets>'
        '<sheet name="Data" sheetId="2" r:id="rId1"/><sheet name="Notes" sheetId="1" r:id="rId0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN_NS}">{_STYLES}</styleSheet>',
        "xl/worksheets/sheet1.xml": _sheet_xml(
            '<row r="1"><c r="A1"><v>1</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": _sheet_xml(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(rows: Sequence[Sequence]) -> bytes:
    """Build a workbook from rows of strings, numbers, ``(number, style)`` tuples and None.

    Odd rows use shared strings and even rows inline strings. A leading ``#`` marks an error cell.
    """
    shared_strings, xml = [], []
    for row_number, row in enumerate(rows, 1):
        xml.append(f'<row r="{row_number}">')
        for column_letter, value in zip(ascii_uppercase, row):
            if isinstance(value, tuple):
                content = f' s="{value[1]}"><v>{value[0]}</v></c>'
            elif not isinstance(value, str):
                content = "/>" if value is None else f"><v>{value}</v></c>"
            elif value.startswith("#"):
                content = f' t="e"><v>{value}</v></c>'
            elif row_number % 2:
                content = f' t="s"><v>{len(shared_strings)}</v></c>'
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            else:
                content = f' t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            xml.append(f'<c r="{column_letter}{row_number}"{content}')
        xml.append("</row>")
    return build_xlsx_package("".join(xml), "".join(shared_strings))


def save_workbooks(output_dir: Path, workbooks: Mapping[str, bytes]) -> str:
    """Write workbooks to ``<output_dir>/<name>.xlsx`` and return the directory."""
    for name, content in workbooks.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / f"{name}.xlsx").write_bytes(content)
    return str(output_dir)


def read_cells(content: bytes) -> dict[int, dict[str, str | Decimal]] | None:
    """Return the first sheet's values by row number and column letters, or None if not a ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        if part not in archive.namelist():
            return []
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    sheet_rel_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    target = next(
        rel.getAttribute("Target")
        for rel in relationships
        if rel.getAttribute("Id") == sheet_rel_id
    )
    shared_strings = [
        _text(item) for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = {}
    for cell in find_elements("xl/" + target.removeprefix("/xl/"), "c"):
        cell_type = cell.getAttribute("t")
        text = _text(cell)
        if text := shared_strings[int(text)] if cell_type == "s" else text:
            column_letters, row_number = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            rows.setdefault(int(row_number), {})[column_letters] = (
                text if cell_type else Decimal(text)
            )
    return rows


def _cast_value(value: str | Decimal | None, column: str) -> object:
    data_type = COLUMN_TYPES[column]
    if value is None:
        return None
    if data_type in ("string", "bigint"):
        text = value if isinstance(value, str) else f"{value.normalize():f}"
        return text if data_type == "string" else int(text)
    if isinstance(value, str):
        timestamp = datetime.strptime(
            value, "%d/%m/%Y %H:%M:%S" if ":" in value else "%d/%m/%Y"
        )
    else:
        timestamp = datetime(1899, 12, 30) + timedelta(seconds=round(value * 86_400))
    return timestamp.date() if data_type == "date" else timestamp


def _text(node: minidom.Node) -> str:
    return (
        node.data
        if node.nodeType == node.TEXT_NODE
        else "".join(map(_text, node.childNodes))
    )


def _sheet_xml(sheet_data: str) -> str:
    return (
        f'<worksheet xmlns="{MAIN_NS}"><sheetData>{sheet_data}</sheetData></worksheet>'
    )


def _links(*relationships: tuple[str, str]) -> str:
    elements = (
        f'<Relationship Id="rId{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{"".join(elements)}</Relationships>'
