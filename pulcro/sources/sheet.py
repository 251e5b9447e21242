"""Types shared by the delimited file and workbook readers."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

Cells = list[str | None]


class UnreadableFile(Exception):
    """Raised when a file's content cannot be parsed. The message gives the reason."""


@dataclass(frozen=True)
class Sheet:
    """A header and its ``n_rows`` data records. Records may be shorter than the header, but never longer."""

    name: str | None
    header: Cells
    records: Iterable[Cells]
    n_rows: int = field(default=0, compare=False)
