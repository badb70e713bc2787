"""Read the first worksheet of .xlsx workbooks as string columns."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from askledger.sources.uploads import (
    Decoded,
    Header,
    Record,
    UnreadableFile,
    find_column_indexes,
    decode_uploads,
)

# Exceptions that reading a truncated, encrypted or otherwise corrupt archive can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# OOXML escape for a control character, or for an underscore that would otherwise start an escape.
_ESCAPE_PATTERN = re.compile("_x(00[01][0-9A-F]|005F)_")


def decode_workbooks(
    uploads_df: DataFrame,
    columns: Sequence[str],
    date_columns: Collection[str] = ("batch_id",),
) -> Decoded:
    """Read `columns` from every *.xlsx upload, using row 1 as the header.

    `position` is the worksheet row number. Rows with all requested columns empty are skipped.
    Empty cells are null. Numbers are read as stored, except in `date_columns`, where they are
    treated as Excel serial dates and formatted as yyyy-MM-dd HH:mm:ss.
    """
    return decode_uploads(
        uploads_df, ".xlsx", partial(_decode_workbook, date_columns), columns
    )


def _decode_workbook(
    date_columns: Collection[str], content: bytes, columns: Sequence[str]
) -> tuple[Header, list[Record]]:
    header, indexes, records = [], [], []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, shared_strings, epoch = _open_first_tab(archive)
            for row_number, cells in _iter_rows(archive, sheet_part):
                if row_number == 1:
                    num_columns = max(cells, default=-1) + 1
                    header = [
                        _parse_cell_value(cells.get(index), shared_strings)
                        for index in range(num_columns)
                    ]
                    indexes = find_column_indexes(header, columns)
                    continue
                values = [
                    _parse_cell_value(
                        cells.get(index),
                        shared_strings,
                        epoch if name in date_columns else None,
                    )
                    for name, index in zip(columns, indexes)
                ]
                if any(values):
                    records.append((row_number, values))
    except _CORRUPT_FILE_ERRORS as exc:
        raise UnreadableFile(f"not a complete workbook ({exc})") from exc
    return header, records


def _open_first_tab(archive: zipfile.ZipFile) -> tuple[str, list[str], datetime]:
    """Return the first worksheet's part name, the shared strings and the serial date epoch."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)

    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    attributes = {name.rpartition("}")[2]: value for name, value in first_sheet.items()}
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]
    uses_1904_dates = any(
        p.get("date1904") in ("1", "true") for p in workbook.findall("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_dates else datetime(1899, 12, 30)
    return parts[attributes["id"]], shared_strings, epoch


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in _iter_elements(
        archive, posixpath.join(directory, f"_rels/{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join("/", directory, rel.attrib["Target"])
        )[1:]
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements matching `tag` without keeping the full XML tree in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _get_local_name(element) == tag:
                yield element
                element.clear()


def _iter_rows(
    archive: zipfile.ZipFile, sheet_part: str
) -> Iterator[tuple[int, dict[int, Element]]]:
    """Yield (row number, cells by column index) for each row.

    A row or cell without an explicit reference follows the previous one.
    """
    row_number = 0
    for row in _iter_elements(archive, sheet_part, "row"):
        row_number = int(row.get("r", row_number + 1))
        index = -1
        cells = {}
        if not 0 < row_number < 2**31:
            raise ValueError(f"bad row number {row_number}")
        for cell in row:
            index = _parse_column_index(cell.get("r")) if cell.get("r") else index + 1
            cells[index] = cell
        yield row_number, cells


def _parse_column_index(address: str) -> int:
    letters = address.rstrip("0123456789")
    if not 1 <= len(letters) <= 3:
        raise ValueError(f"bad cell address {address}")
    index = 0
    for letter in letters:
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _parse_cell_value(
    cell: Element | None, shared_strings: list[str], epoch: datetime | None = None
) -> str | None:
    if cell is None:
        return None
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return (
            "".join(
                _extract_text(child) for child in cell if _get_local_name(child) == "is"
            )
            or None
        )
    raw_value = next(
        (child.text for child in cell if _get_local_name(child) == "v"), None
    )
    if raw_value and cell_type == "s":
        return shared_strings[int(raw_value)] or None
    if raw_value and cell_type == "d":
        return (
            datetime.fromisoformat(raw_value)
            .replace(tzinfo=None)
            .isoformat(" ", "seconds")
        )
    if raw_value and cell_type == "n" and epoch:
        return _format_date_serial(raw_value, epoch)
    return raw_value


def _extract_text(item: Element) -> str:
    """Concatenate and unescape a string item's text runs, skipping phonetic annotations."""
    fragments = (
        node.text or ""
        for child in item
        if _get_local_name(child) != "rPh"
        for node in child.iter()
        if _get_local_name(node) == "t"
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), "".join(fragments))


def _format_date_serial(serial: str, epoch: datetime) -> str:
    """A serial beyond the calendar is marked with '#', so that it cannot pass for yyyyMMdd."""
    try:
        seconds = (Decimal(serial) * 86400).quantize(1, ROUND_HALF_UP)
        return (epoch + timedelta(seconds=int(seconds))).isoformat(" ")
    except (ArithmeticError, ValueError):
        return f"#{serial}"


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]
