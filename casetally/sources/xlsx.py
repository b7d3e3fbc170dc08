"""Low-level .xlsx I/O that Spark lacks: extracting cells and zipping rows into workbooks.

Both run on executors. Type conversion, validation and cell rendering are Spark expressions.
"""

import io
import posixpath
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from xml.etree import ElementTree

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with the job, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384
MAX_CELL_CHARACTERS = 32_767
# The date with serial number 0 in the default and 1904 date systems.
EXCEL_EPOCH = date(1899, 12, 30)
EXCEL_EPOCH_1904 = date(1904, 1, 1)
# Cell style indexes in generated workbooks.
NUMBER_STYLE, DATE_STYLE, TIME_STYLE = range(3)

RECORD_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "kind": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.map_(pa.string(), pa.string()),
        "formats": pa.map_(pa.string(), pa.string()),
        "day_zero": pa.date32(),
        "data_rows": pa.int64(),
        "damage": pa.string(),
        "file_bytes": pa.binary(),
    }
)
BLOCK_SCHEMA = pa.schema(
    {
        "_file": pa.int32(),
        "_block": pa.int64(),
        "size": pa.int64(),
        "packed": pa.binary(),
    }
)
SPLIT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "excerpt": pa.int32(), "file_bytes": pa.binary()}
)

_ROWS_PER_BATCH = 2_000
_BYTES_PER_CHUNK = 1 << 16
# Larger sheets need ZIP64, which not every spreadsheet application supports.
_ZIP64_THRESHOLD_BYTES = 2_000_000_000
_NUMBER_FORMAT_XPATH = "{*}numFmts/{*}numFmt"
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# Static OOXML parts of a single-sheet workbook.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_START = f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode()
_SHEET_END = b"</sheetData></worksheet>"
_ROW_END = b"</row>"
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>
<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>
<Override PartName="/{_SHEET_PART}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>
</Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
</Relationships>""",
    "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets>
</workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">
<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>
</Relationships>""",
    "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN_NS}">
<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>
<fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders>
<cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="3">
<xf/><xf numFmtId="14" applyNumberFormat="1"/><xf numFmtId="22" applyNumberFormat="1"/>
</cellXfs>
</styleSheet>""",
}


class FirstSheetReader:
    """Reads the first sheet, in tab order, of an in-memory workbook."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = self._links("")["officeDocument"]
        workbook = ElementTree.fromstring(self.archive.read(workbook_part))
        self.namespace = workbook.tag.removesuffix("workbook")
        properties = workbook.find("{*}workbookPr")
        uses_1904_epoch = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self.day_zero = EXCEL_EPOCH_1904 if uses_1904_epoch else EXCEL_EPOCH

        rels = self._links(workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        self.part = next(
            rels[rel_id] for name, rel_id in sheet.items() if name.endswith("}id")
        )
        string_items = (
            self._items(rels["sharedStrings"], "sst") if "sharedStrings" in rels else ()
        )
        self.shared_strings = [self._text(item) for item in string_items]
        styles = ElementTree.fromstring(
            self.archive.read(rels.get("styles", workbook_part))
        )
        codes = {
            fmt.get("numFmtId"): fmt.get("formatCode")
            for fmt in styles.findall(_NUMBER_FORMAT_XPATH)
        }
        fmt_ids = (
            style.get("numFmtId", "0") for style in styles.findall("{*}cellXfs/{*}xf")
        )
        self.formats = {
            str(i): codes.get(fmt_id, f"[{fmt_id}]") for i, fmt_id in enumerate(fmt_ids)
        }

    def rows(self) -> Iterator[tuple[int, dict[str, str], dict[str, str]]]:
        """Yield (row number, text by column, number format by column) for each non-empty row."""
        row_num = 0
        value_tag = self.namespace + "v"
        inline_tag = self.namespace + "is"
        lookups = {"s": self.shared_strings, "b": ("FALSE", "TRUE")}
        for row in self._items(self.part, "worksheet/{*}sheetData"):
            row_num = int(row.get("r", row_num + 1))
            column = ""
            texts = {}
            number_formats = {}
            for cell in row:
                column = cell.get("r", "").rstrip("0123456789") or next_column(column)
                cell_type = cell.get("t", "n")
                text = cell.findtext(value_tag)
                if cell_type == "inlineStr":
                    text = self._text(cell.find(inline_tag))
                elif text and cell_type in lookups:
                    text = lookups[cell_type][int(text)]
                if text:
                    texts[column] = text
                    if cell_type == "n":
                        number_formats[column] = self.formats.get(
                            cell.get("s", "0"), ""
                        )
            if texts:
                yield row_num, texts, number_formats

    def _text(self, item: ElementTree.Element | None) -> str:
        text = "" if item is None else item.findtext(self.namespace + "t")
        if text is None:
            text = "".join(run.text or "" for run in item.findall("{*}r/{*}t"))
        if "_x" in text:
            text = _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        return text

    def _items(self, part: str, container: str) -> Iterator[ElementTree.Element]:
        """Parse an XML part incrementally, yielding and then freeing each ``container`` child."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while chunk := stream.read(_BYTES_PER_CHUNK):
                parser.feed(chunk)
                for parent in document.findall("{*}" + container):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall("{*}" + container + "/*")

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        rels_xml = self.archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        rels = {}
        for rel in ElementTree.fromstring(rels_xml):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            rels[rel.get("Id")] = rels[posixpath.basename(rel.get("Type"))] = target
        return rels


def next_column(letters: str) -> str:
    """Return the next column's letters: A after an empty string, B after A, AA after Z."""
    if not letters:
        return "A"
    if letters[-1] == "Z":
        return next_column(letters[:-1]) + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)


def unzip_workbooks(
    batches: Iterable[pa.RecordBatch], keep_repeats: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each workbook into one record per row, plus a summary with a null ``sheet_row``.

    Rows are buffered until the whole file is parsed, so a corrupt file yields no partial data.
    """
    for batch in batches:
        for index in range(batch.num_rows):
            (delivery,) = batch.slice(index, 1).to_pylist()
            try:
                record_batches = list(_read_record_batches(delivery, keep_repeats))
            except MemoryError:
                raise
            except Exception as error:
                # Corrupt files can raise a wide range of zip, XML and lookup errors.
                error_message = f"{type(error).__name__}: {error}"
                record_batches = [
                    _to_record_batch([{**delivery, "damage": error_message}])
                ]
            yield from record_batches


def _read_record_batches(
    delivery: dict, keep_repeats: bool
) -> Iterator[pa.RecordBatch]:
    reader = FirstSheetReader(delivery["file_bytes"])
    requested = delivery["wanted"]
    metadata = {**delivery, "day_zero": reader.day_zero, "file_bytes": None}
    headers, selected, missing, records, row_count = (
        {},
        {},
        set(delivery["required"]),
        [],
        0,
    )
    for row_num, texts, number_formats in reader.rows():
        if row_num == 1:
            headers = _columns_by_header(texts, keep_repeats)
            missing -= headers.keys()
            selected = {
                name: col
                for name, col in headers.items()
                if requested is None or name in requested
            }
            continue
        row_count += 1
        if requested != [] and not missing:
            cells = [
                (name, texts[col]) for name, col in selected.items() if col in texts
            ]
            formats = [
                (name, number_formats[col])
                for name, col in selected.items()
                if col in number_formats
            ]
            records.append(
                {**metadata, "sheet_row": row_num, "cells": cells, "formats": formats}
            )
        if len(records) == _ROWS_PER_BATCH:
            yield _to_record_batch(records)
            records = []
    summary = {"cells": dict.fromkeys(headers), "data_rows": row_count}
    yield _to_record_batch([*records, (delivery if missing else metadata) | summary])


def _columns_by_header(texts: dict[str, str], keep_repeats: bool) -> dict[str, str]:
    """Map headers to column letters. Duplicates are dropped, or suffixed ``.1``, ``.2``, etc."""
    columns = {}
    for column, text in texts.items():
        header, suffix = text, 0
        while keep_repeats and header in columns:
            suffix += 1
            header = f"{text}.{suffix}"
        columns.setdefault(header, column)
    return columns


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(records, pa.struct(RECORD_SCHEMA)))


def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress sorted sheet rows by block. Each input row is (file ID, block ID, row XML)."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (file_id, block_id), block_rows in groupby(rows, key=itemgetter(0, 1)):
        xml = b"".join(map(itemgetter(2), block_rows))
        yield pa.record_batch(
            [[file_id], [block_id], [len(xml)], [zlib.compress(xml, 1)]], BLOCK_SCHEMA
        )


def zip_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream blocks of rows, sorted by file and block, into workbooks, and yield each file's URI.

    Each input row is (file URI, total sheet XML size in bytes, compressed block XML).
    """
    blocks = (block for batch in batches for block in zip(*batch.to_pydict().values()))
    for (uri, size), sheet_blocks in groupby(blocks, key=itemgetter(0, 1)):
        xml_chunks = (zlib.decompress(compressed) for _, _, compressed in sheet_blocks)
        _write_file_atomically(
            uri, _build_workbook(xml_chunks, size > _ZIP64_THRESHOLD_BYTES)
        )
        yield pa.record_batch({"uri": [uri]})


def cut_workbooks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split :func:`zip_workbooks` output into workbooks of about ``size`` bytes of XML each."""
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["file_bytes"]):
            for split_index, split_bytes in enumerate(
                _split_workbook(content.as_py(), size)
            ):
                yield pa.record_batch(
                    [[name.as_py()], [split_index], [split_bytes]], SPLIT_SCHEMA
                )


def _split_workbook(content: bytes, size: int) -> Iterator[bytes]:
    """Yield workbooks with the header row and the next chunk of rows, preserving row numbers.

    Generated rows contain their own row number and inline strings, in which ``<`` is escaped. The
    sheet can therefore be split after any closing row tag without parsing the XML.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    other_parts = {
        name: archive.read(name) for name in archive.namelist() if name != _SHEET_PART
    }
    if other_parts != {name: xml.encode() for name, xml in _FIXED_PARTS.items()}:
        raise ValueError(
            "Only a workbook that this library wrote can be cut into excerpts"
        )
    with archive.open(_SHEET_PART) as sheet:
        sheet.read(len(_SHEET_START))
        header, remainder = b"", b""
        while chunk := sheet.read(size):
            rows, end_tag, remainder = (remainder + chunk).rpartition(_ROW_END)
            if end_tag:
                yield _build_workbook([header, rows, end_tag])
                header = header or rows.partition(end_tag)[0] + end_tag
    if remainder != _SHEET_END:
        raise ValueError("The sheet does not end after its last row")


def _build_workbook(xml_chunks: Iterable[bytes], use_zip64: bool = False) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=2) as archive:
        for name, xml in _FIXED_PARTS.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
        with archive.open(_SHEET_PART, "w", force_zip64=use_zip64) as sheet:
            sheet.writelines(chain([_SHEET_START], xml_chunks, [_SHEET_END]))
    return buffer.getvalue()


def _write_file_atomically(uri: str, content: bytes) -> None:
    """Write via a hidden temp file, so a failed or retried task leaves no partial output file."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@")
    )
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)
