"""Read raw cell values from one sheet of an .xlsx file. Type casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

MAX_ROWS = 1_048_576

# Escape sequence for UTF-16 code units that XML cannot represent, e.g. _x000D_ for a carriage return.
UNICODE_ESCAPE_PATTERN = re.compile("_x([0-9A-Fa-f]{4})_")


class MissingSheetError(LookupError):
    """Raised when a valid workbook has no sheet with the requested name."""


class Cell(NamedTuple):
    """A raw cell value: either text or an unparsed numeric string."""

    text: str | None = None
    number: str | None = None


def column_letters_to_number(letters: str) -> int:
    """Convert column letters to a 1-based column number, e.g. A to 1 and AA to 27."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def read_sheet(
    content: bytes, sheet_name: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row's number and its cells keyed by column number, skipping empty and error cells."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        (workbook_path,) = _get_related_parts(archive, "", "officeDocument").values()
        sheets = ElementTree.fromstring(archive.read(workbook_path)).find("{*}sheets")
        if sheets is None:
            raise ValueError("the document is not a workbook")
        sheet = next(
            (sheet for sheet in sheets if sheet.get("name") == sheet_name), None
        )
        if sheet is None:
            raise MissingSheetError(f"no sheet is named {sheet_name!r}")
        (rel_id,) = (
            value for attribute, value in sheet.items() if attribute.endswith("}id")
        )
        shared_strings = [
            _extract_text(item)
            for part in _get_related_parts(
                archive, workbook_path, "sharedStrings"
            ).values()
            for item in _iter_elements(archive, part, "si")
        ]

        row_no = 0
        for row in _iter_elements(
            archive, _get_related_parts(archive, workbook_path, "sheet")[rel_id], "row"
        ):
            # A row or cell without an explicit reference directly follows the previous one.
            row_no = int(row.get("r", row_no + 1))
            column = 0
            cells = {}
            if not 0 < row_no <= MAX_ROWS:
                raise ValueError(f"a sheet has no row {row_no}")
            for element in row:
                column = (
                    column_letters_to_number(element.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                cell = _parse_cell(element, shared_strings)
                if any(cell):
                    cells[column] = cell
            yield row_no, cells


def _get_related_parts(
    archive: zipfile.ZipFile, part: str, rel_type: str
) -> dict[str, str]:
    """Return the archive paths that ``part`` references with type ``rel_type``, keyed by relationship ID."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(folder, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type").endswith(rel_type)
    }


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _get_local_name(element) == tag:
                yield element
                element.clear()


def _parse_cell(element: Element, shared_strings: list[str]) -> Cell:
    cell_type = element.get("t", "n")
    children = {_get_local_name(child): child for child in element}
    if "is" in children:
        return Cell(text=_extract_text(children["is"]))
    value = children["v"].text if "v" in children else None
    if not value or cell_type == "e":
        return Cell()
    if cell_type == "s":
        return Cell(text=shared_strings[int(value)])
    if cell_type == "b":
        return Cell(text="TRUE" if value == "1" else "FALSE")
    return Cell(number=value) if cell_type == "n" else Cell(text=_unescape(value))


def _extract_text(element: Element) -> str:
    """Concatenate plain text and rich text runs, excluding phonetic hints."""
    if _get_local_name(element) == "t":
        return _unescape(element.text or "")
    return "".join(
        _extract_text(child)
        for child in element
        if _get_local_name(child) in ("t", "r")
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = UNICODE_ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _get_local_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]
