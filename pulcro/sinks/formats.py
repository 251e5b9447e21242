"""The two output file formats. Each turns Arrow columns of text into bytes, a batch at a time."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import BinaryIO, ClassVar
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pulcro.sources.workbook import MAX_SHEET_ROWS

OUTPUT_DELIMITER = ";"
MAX_CELL_CHARS = 32_767

_FORBIDDEN_IN_XML = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]"
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}

# A number cell holds neither infinity nor more than 15 exact digits.
_UNSAFE_NUMBER_PATTERN = "^-?(?:inf|[0-9]{16,})$"
_SHEET_NAME_PATTERN = re.compile(
    r"(?!')[^\x00-\x1f\ud800-\udfff\ufffe\uffff\[\]:*?/\\]{1,31}(?<!')"
)

_LARGE_SHEET_BYTES = 256 << 20

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_SHEET_NAMESPACE = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE = "application/vnd.openxmlformats"


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8 text with semicolons between fields. Its parts of ``max_rows`` can simply be joined."""

    max_rows: int
    extension: ClassVar[str] = "csv"
    continues: ClassVar[bool] = True

    def fit(self, cells: pa.Array) -> pa.Array:
        """The values as the file will hold them, which is unchanged."""
        return cells

    def fit_column(self, text: Column) -> Column:
        """:meth:`fit` as an expression."""
        return text

    def render(self, columns: Sequence[pa.Array], line_numbers: pa.Array) -> pa.Array:
        """One line per row. A lone empty field is quoted, or it would read as a blank line."""
        needs_quotes = f'[{OUTPUT_DELIMITER}"\r\n]' + (
            "|^$" if len(columns) == 1 else ""
        )
        pieces = []
        for cells in columns:
            in_quotes = _concat('"', pc.replace_substring(cells, '"', '""'), '"')
            pieces += [
                pc.if_else(
                    pc.match_substring_regex(cells, needs_quotes), in_quotes, cells
                ),
                OUTPUT_DELIMITER,
            ]
        return _concat(*pieces[:-1], "\n")

    def write(self, stream: BinaryIO, rendered: Iterator[bytes]) -> None:
        """Write a whole file from its rendered rows."""
        stream.writelines(rendered)


@dataclass(frozen=True)
class XlsxFormat:
    """A workbook with one sheet. Rows beyond the format's limit make it oversize.

    ``cell_types`` marks columns that are stored as numbers (``n``) or flags (``b``), by position.
    All others are text, so that no value is ever taken for a formula, and so are whole numbers that a
    number cell would round.
    """

    sheet_name: str = "Sheet1"
    cell_types: tuple[str | None, ...] = ()
    max_rows: int = MAX_SHEET_ROWS - 1
    extension: ClassVar[str] = "xlsx"
    continues: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if not _SHEET_NAME_PATTERN.fullmatch(self.sheet_name):
            raise ValueError(
                f"sheet name {self.sheet_name!r} needs 1 to 31 characters, no []:*?/\\ or outer quotes"
            )

    def fit(self, cells: pa.Array) -> pa.Array:
        """The values as the sheet will hold them: without what XML forbids, and cut to a cell's size."""
        return pc.utf8_slice_codeunits(
            pc.replace_substring_regex(cells, _FORBIDDEN_IN_XML, ""), 0, MAX_CELL_CHARS
        )

    def fit_column(self, text: Column) -> Column:
        """:meth:`fit` as an expression."""
        return F.substring(
            F.regexp_replace(text, _FORBIDDEN_IN_XML, ""), 1, MAX_CELL_CHARS
        )

    def render(self, columns: Sequence[pa.Array], line_numbers: pa.Array) -> pa.Array:
        """One ``row`` element per row; empty values give no cell."""
        numbers = line_numbers.cast(pa.large_string())
        elements = []
        for index, cells in enumerate(columns):
            content = _concat(
                'inlineStr"><is><t xml:space="preserve">',
                _escape_xml(cells),
                "</t></is>",
            )
            if cell_type := dict(enumerate(self.cell_types)).get(index):
                stored = (
                    pc.equal(cells, "True").cast(pa.int8()).cast(cells.type)
                    if cell_type == "b"
                    else cells
                )
                is_text = pc.or_(
                    pc.equal(line_numbers, 1),
                    pc.match_substring_regex(cells, _UNSAFE_NUMBER_PATTERN),
                )
                content = pc.if_else(
                    is_text, content, _concat(f'{cell_type}"><v>', stored, "</v>")
                )
            element = _concat(
                f'<c r="{_column_letters(index)}', numbers, '" t="', content, "</c>"
            )
            elements.append(pc.if_else(pc.equal(cells, ""), cells, element))
        return _concat('<row r="', numbers, '">', *elements, "</row>")

    def write(self, stream: BinaryIO, rendered: Iterator[bytes]) -> None:
        """Write a whole file from its rendered rows, compressing them as they come.

        An entry that may outgrow 2 GiB has to say so first, in a form that older readers refuse.
        So the start of the sheet is held back, and only a sheet that goes on is marked that way.
        """
        start = bytearray(
            f'{_XML_DECLARATION}<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>'.encode()
        )
        while (
            len(start) < _LARGE_SHEET_BYTES
            and (rows := next(rendered, None)) is not None
        ):
            start += rows
        with zipfile.ZipFile(
            stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for name, content in self._fixed_parts().items():
                archive.writestr(
                    zipfile.ZipInfo(name),
                    _XML_DECLARATION + content,
                    zipfile.ZIP_DEFLATED,
                    1,
                )
            with archive.open(
                "xl/worksheets/sheet1.xml",
                "w",
                force_zip64=len(start) >= _LARGE_SHEET_BYTES,
            ) as sheet:
                sheet.writelines(
                    chain([start], rendered, [b"</sheetData></worksheet>"])
                )

    def _fixed_parts(self) -> dict[str, str]:
        return {
            "[Content_Types].xml": (
                f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
                f'<Default Extension="rels" ContentType="{_MEDIA_TYPE}-package.relationships+xml"/>'
                f"{_content_type_xml('workbook', 'sheet.main')}{_content_type_xml('worksheets/sheet1', 'worksheet')}</Types>"
            ),
            "_rels/.rels": _relationships_xml("officeDocument", "xl/workbook.xml"),
            "xl/_rels/workbook.xml.rels": _relationships_xml(
                "worksheet", "worksheets/sheet1.xml"
            ),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
                f'<sheet name={quoteattr(self.sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
            ),
        }


FileFormat = CsvFormat | XlsxFormat


def _concat(*pieces: pa.Array | str) -> pa.Array:
    typed = (
        pa.scalar(piece, pa.large_string()) if isinstance(piece, str) else piece
        for piece in (*pieces, "")
    )
    return pc.binary_join_element_wise(*typed)


def _escape_xml(cells: pa.Array) -> pa.Array:
    # Readers take _x0041_ for the letter A, unless its underscore is itself written that way.
    cells = pc.replace_substring_regex(cells, "_(x[0-9A-Fa-f]{4})", r"_x005F_\1")
    for character, escape in _XML_ESCAPES.items():
        cells = pc.replace_substring(cells, character, escape)
    return cells


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _content_type_xml(part: str, kind: str) -> str:
    return f'<Override PartName="/xl/{part}.xml" ContentType="{_MEDIA_TYPE}-officedocument.spreadsheetml.{kind}+xml"/>'


def _relationships_xml(kind: str, target: str) -> str:
    return (
        f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/></Relationships>'
    )
