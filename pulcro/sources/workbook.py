"""Read the cell values of an Office Open XML workbook as strings. Runs on executors."""

from __future__ import annotations

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import cache
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import numpy as np

from pulcro.sources.sheet import Cells, Sheet, UnreadableFile

MAX_SHEET_ROWS = 1_048_576
MAX_SHEET_COLUMNS = 16_384

_KEPT_BYTES = 16 << 20

# IDs of the built-in date and time formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")
_ROUNDING_OFFSET = timedelta(seconds=0.5)
_BINARY_SIGNATURE = b"\xd0\xcf\x11\xe0"

# Exceptions raised by corrupt content. OSError is excluded: a file that cannot be fetched should fail its task.
_ARCHIVE_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError)
_PART_PARSE_ERRORS = (ElementTree.ParseError, LookupError, ValueError, OverflowError)


def read_workbook(
    stream: BinaryIO, keep_blank_rows: bool = False, first_only: bool = False
) -> list[Sheet]:
    """Return the worksheets in tab order, each from A1 to its last non-empty row and column.

    All sheets are validated first, even with ``first_only``. Small workbooks are cached during
    validation; larger ones are re-read row by row from ``stream``, which must remain open.
    """
    if stream.read(len(_BINARY_SIGNATURE)) == _BINARY_SIGNATURE:
        raise UnreadableFile("binary or encrypted workbook; save it as a plain .xlsx")
    try:
        archive = zipfile.ZipFile(stream)
        if any(
            entry.compress_type > zipfile.ZIP_DEFLATED or entry.header_offset < 0
            for entry in archive.filelist
        ):
            raise zipfile.BadZipFile("its directory is damaged")
        workbook = _Workbook(archive, keep_blank_rows)
        sheets = []
        is_small = sum(entry.file_size for entry in archive.filelist) <= _KEPT_BYTES
        for name, part in workbook.worksheets():
            sheets.append(
                workbook.checked_sheet(
                    name, part, keep=is_small and not (first_only and sheets)
                )
            )
        return sheets[:1] if first_only else sheets
    except (*_ARCHIVE_ERRORS, *_PART_PARSE_ERRORS) as error:
        raise UnreadableFile(f"not an intact workbook: {error}") from error


class _Workbook:
    """An open archive and the metadata needed to decode its cells: shared strings, date styles and date system."""

    def __init__(self, archive: zipfile.ZipFile, keep_blank_rows: bool) -> None:
        self.archive = archive
        self.keep_blank_rows = keep_blank_rows
        workbook_part = dict(self._relations("").values())["officeDocument"]
        self.book = ElementTree.fromstring(archive.read(workbook_part))
        self.ns = self.book.tag.removesuffix("workbook")
        self.value_tag, self.inline_tag, self.run_tag, self.text_tag = (
            self.ns + tag for tag in ("v", "is", "r", "t")
        )
        self.relations = self._relations(workbook_part)
        parts = dict(self.relations.values())
        items = (
            self._children(parts["sharedStrings"], f"{self.ns}sst")
            if "sharedStrings" in parts
            else []
        )
        self.strings = list(map(self._text, items))
        self.date_styles = (
            self._date_styles(parts["styles"]) if "styles" in parts else set()
        )
        self.from_1904 = any(
            p.get("date1904") in ("1", "true")
            for p in self.book.iter(f"{self.ns}workbookPr")
        )

    def worksheets(self) -> Iterator[tuple[str | None, str]]:
        for sheet in self.book.iter(f"{self.ns}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
            }
            rel_type, part = self.relations[attributes["id"]]
            if rel_type == "worksheet":
                yield sheet.get("name"), part

    def checked_sheet(self, name: str | None, part: str, keep: bool) -> Sheet:
        header = []
        width = 0
        max_row_no = 0
        is_sorted = True
        cached_rows = []
        for row_no, cells in self._rows(part):
            header = cells if row_no == 1 else header
            width = max(width, len(cells))
            max_row_no, is_sorted = (
                max(max_row_no, row_no),
                is_sorted and row_no > max_row_no,
            )
            if keep:
                cached_rows.append((row_no, cells))
        records = _iter_data_rows(cached_rows if keep else self._rows(part), is_sorted)
        padded_header = header + [None] * (width - len(header))
        return Sheet(
            name,
            padded_header,
            list(records) if keep else records,
            max(max_row_no - 1, 0),
        )

    def _rows(self, part: str) -> Iterator[tuple[int, Cells]]:
        row_no = 0
        for row in self._children(part, f"*/{self.ns}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            col_no = 0
            cells = []
            if row_no > MAX_SHEET_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            for cell in row:
                col_no = (
                    _parse_column_number(ref.rstrip("0123456789"))
                    if (ref := cell.get("r"))
                    else col_no + 1
                )
                if (value := self._value(cell)) == "":
                    continue
                if col_no == len(cells) + 1:
                    cells.append(value)
                else:
                    cells += [None] * (col_no - len(cells))
                    cells[col_no - 1] = value
            if cells or self.keep_blank_rows:
                yield row_no, cells

    def _value(self, cell: Element) -> str | None:
        """Return a cell's text: an empty string for a blank cell, ``None`` for an error cell."""
        cell_type = cell.get("t", "n")
        if (
            cell_type == "inlineStr"
            and (item := cell.find(self.inline_tag)) is not None
        ):
            return self._text(item)
        raw_value = cell.findtext(self.value_tag)
        if not raw_value:
            return ""
        match cell_type:
            case "s":
                return self.strings[int(raw_value)]
            case "n" if cell.get("s", "0") in self.date_styles:
                return self._date(float(raw_value))
            case "n":
                return np.format_float_positional(float(raw_value) + 0.0, trim="-")
            case "b":
                return str(raw_value in ("1", "true"))
            case "d":
                return _format_timestamp(
                    datetime.fromisoformat(raw_value).replace(tzinfo=None)
                )
            case "e":
                return None
        return _unescape(raw_value)

    def _date(self, serial: float) -> str | None:
        # Excel's 1900 date system incorrectly treats 1900 as a leap year.
        epoch = (
            datetime(1904, 1, 1)
            if self.from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return _format_timestamp(epoch + timedelta(days=serial))
        except (OverflowError, ValueError):
            return None

    def _text(self, item: Element) -> str:
        text = item.findtext(self.text_tag, "")
        for run in item.findall(self.run_tag):
            text += run.findtext(self.text_tag, "")
        return _unescape(text) if "_x" in text else text

    def _date_styles(self, part: str) -> set[str]:
        styles = ElementTree.fromstring(self.archive.read(part))
        is_date = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
        for custom_format in styles.iterfind(f"{self.ns}numFmts/*"):
            placeholders = _FORMAT_LITERAL.sub("", custom_format.get("formatCode", ""))
            is_date[custom_format.get("numFmtId")] = bool(
                re.search("(?i)[dmyhs]", placeholders)
            )
        formats = enumerate(styles.iterfind(f"{self.ns}cellXfs/*"))
        return {
            str(index) for index, style in formats if is_date.get(style.get("numFmtId"))
        }

    def _relations(self, source_part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``source_part`` to its type and its target path in the archive."""
        directory, name = posixpath.split(source_part)
        rels = ElementTree.fromstring(
            self.archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
        return {
            rel.attrib["Id"]: (
                rel.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(directory, rel.attrib["Target"])
                ).lstrip("/"),
            )
            for rel in rels
        }

    def _children(self, part: str, path: str) -> Iterator[Element]:
        """Parse ``part`` incrementally, yielding and then releasing the children of the element at ``path``."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self.archive.open(part) as stream:
            while chunk := stream.read(1 << 15):
                parser.feed(chunk)
                for parent in document.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.findall(f"{path}/*")


def _iter_data_rows(
    rows: Iterable[tuple[int, Cells]], is_sorted: bool
) -> Iterator[Cells]:
    """Yield rows from row 2 onward, filling gaps with empty rows. Only unsorted input is fully buffered."""
    next_row_no = 2
    for row_no, cells in rows if is_sorted else sorted(dict(rows).items()):
        if row_no >= next_row_no:
            yield from ([] for _ in range(next_row_no, row_no))
            yield cells
            next_row_no = row_no + 1


@cache
def _parse_column_number(letters: str) -> int:
    col_no = sum(
        26**power * (ord(letter) - ord("A") + 1)
        for power, letter in enumerate(reversed(letters.upper()))
    )
    if not 0 < col_no <= MAX_SHEET_COLUMNS:
        raise ValueError(f"column {letters} lies outside the sheet")
    return col_no


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + _ROUNDING_OFFSET).isoformat(" ", "seconds")


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
