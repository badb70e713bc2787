"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(
    rows: Sequence[Sequence[str | float | None]], use_shared_strings: bool = True
) -> bytes:
    """Build a workbook with `rows` in its first worksheet, omitting cells whose value is None."""
    shared_strings, row_elements = [], []
    for row_number, row in enumerate(rows, 1):
        cells = []
        for col_index, value in enumerate(row):
            cell_ref = f"{' ABC'[col_index // 26].strip()}{chr(ord('A') + col_index % 26)}{row_number}"
            text_xml = f"<t>{escape(str(value), {chr(13): '&#13;'})}</t>"
            if isinstance(value, str) and use_shared_strings:
                cells.append(
                    f'<c r="{cell_ref}" t="s"><v>{len(shared_strings)}</v></c>'
                )
                shared_strings.append(f"<si>{text_xml}</si>")
            elif isinstance(value, str):
                cells.append(f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>')
            elif value is not None:
                cells.append(f'<c r="{cell_ref}"><v>{value}</v></c>')
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return build_workbook_from_xml("".join(row_elements), "".join(shared_strings))


def build_workbook_from_xml(
    sheet_data: str, shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build a workbook from raw XML.

    The first worksheet is stored after an empty dummy sheet to catch readers that rely on
    archive order.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    sheets_xml = '<sheets><sheet name="first" r:id="r1"/><sheet name="decoy" r:id="r0"/></sheets>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "sheet1.xml"),
            ("worksheet", "/xl/sheet2.xml"),
            ("sharedStrings", "s.xml"),
        ),
        "xl/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/s.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def make_upload_rows(*files: tuple[str, bytes]) -> list[dict]:
    """Build upload table rows from (name, content) pairs, with file IDs starting at 1."""
    return [
        {
            "file_id": file_id,
            "file_name": name,
            "uploaded_at": datetime(2026, 7, 1),
            "content": content,
        }
        for file_id, (name, content) in enumerate(files, 1)
    ]
