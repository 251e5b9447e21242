"""Parse records from a delimited UTF-8 file or a byte range of one. Runs on the executors."""

from __future__ import annotations

import codecs
import csv
import math
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

from pulcro.sources.sheet import Cells, UnreadableFile

# Candidate delimiters, in tie-break order.
DELIMITERS = ",;\t|"

# Only LF and CRLF end a record. Mask bare CRs from the csv module with a surrogate, which valid text never contains.
_LONE_CR = re.compile("\r(?!\n)")
_HIDDEN_CR = "\ud800"


class DelimitedFile:
    """An open file with its header parsed. The delimiter is inferred from the first non-empty line."""

    def __init__(self, stream: BinaryIO) -> None:
        csv.field_size_limit(sys.maxsize)
        self._stream = stream
        start = (
            len(codecs.BOM_UTF8)
            if stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
        first_line = next(
            (line for line in _LineReader(stream, start) if line.strip("\r\n")), None
        )
        if first_line is None:
            raise UnreadableFile("the file holds no record")
        self._delimiter = max(DELIMITERS, key=first_line.count)
        lines = _LineReader(stream, start)
        self.header: Cells = next(filter(None, self._split(lines)))
        self._body_start = lines.position
        self.ends_in_quotes = False

    def records(
        self, start: int = 0, end: float = math.inf, in_quotes: bool = False
    ) -> Iterator[Cells]:
        """Yield the records that start within the byte range.

        ``in_quotes`` indicates whether the range's first line starts inside a quoted field. Once the
        iterator is exhausted, ``ends_in_quotes`` holds that state for the first line after the range.
        """
        if start <= self._body_start:
            start = self._body_start
        else:
            start = self._next_line(start)
            if in_quotes:
                continuation_lines = _LineReader(self._stream, start, end, prefix='"')
                next(csv.reader(continuation_lines, delimiter=self._delimiter), None)
                if continuation_lines.exhausted:
                    self.ends_in_quotes = True
                    return
                start = continuation_lines.position

        lines = _LineReader(self._stream, start)
        reader = self._split(lines)
        while lines.position < end and (record := next(reader, None)) is not None:
            if len(record) > len(self.header):
                raise UnreadableFile("a record is longer than the header")
            if record:
                yield record
        self.ends_in_quotes = lines.position > end and lines.position > self._next_line(
            int(end)
        )

    def _split(self, lines: _LineReader) -> Iterator[Cells]:
        try:
            for record in csv.reader(lines, delimiter=self._delimiter):
                if lines.exhausted:
                    raise UnreadableFile("the file ends inside quotes")
                yield (
                    [cell.replace(_HIDDEN_CR, "\r") for cell in record]
                    if lines.hid_cr
                    else record
                )
        except csv.Error as error:
            raise UnreadableFile(str(error)) from error

    def _next_line(self, position: int) -> int:
        """Return the byte offset of the first line that starts at or after ``position``."""
        self._stream.seek(position - 1)
        return position - 1 + len(self._stream.readline())


class _LineReader:
    """Iterate over the decoded lines that start within a byte range, tracking the current offset."""

    def __init__(
        self, stream: BinaryIO, start: int, end: float = math.inf, prefix: str = ""
    ) -> None:
        self._stream = stream
        self._end = end
        self._prefix = prefix
        self.position = start
        self.exhausted = False
        self.hid_cr = False

    def __iter__(self) -> Iterator[str]:
        self._stream.seek(self.position)
        prefix = self._prefix
        while self.position < self._end and (raw_line := self._stream.readline()):
            self.position += len(raw_line)
            try:
                line, n_masked = _LONE_CR.subn(_HIDDEN_CR, prefix + raw_line.decode())
            except UnicodeDecodeError as error:
                raise UnreadableFile("the file is not valid UTF-8") from error
            prefix, self.hid_cr = "", self.hid_cr or n_masked > 0
            yield line
        self.exhausted = True
