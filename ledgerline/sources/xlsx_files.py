"""Write workbooks that spreadsheet programs, and this package's own reader, open."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from xml.sax.saxutils import escape, quoteattr

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
WORKBOOK_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml"
HEAD = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

#: Characters that XML can't hold or changes, and text that would read as an escape of one.
_ESCAPED = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")


def _cell(value: str | int | Decimal | None) -> str:
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        text = escape(_ESCAPED.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
        return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f"<c><v>{value:f}</v></c>" if isinstance(value, Decimal) else f"<c><v>{value}</v></c>"


def workbook(sheets: Iterable[tuple[str, Iterator[list]]]) -> bytes:
    """An Office Open XML workbook of ``(name, rows)``; rows are written one at a time."""
    out, names = io.BytesIO(), []
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, rows in sheets:
            names.append(name)
            with archive.open(f"xl/worksheets/sheet{len(names)}.xml", "w") as part:
                part.write(f'{HEAD}<worksheet xmlns="{MAIN}"><sheetData>'.encode())
                for number, row in enumerate(rows, start=1):
                    part.write(f'<row r="{number}">{"".join(map(_cell, row))}</row>'.encode())
                part.write(b"</sheetData></worksheet>")
        numbered = list(enumerate(names, start=1))
        kinds = [("xl/workbook.xml", "sheet.main"), *((f"xl/worksheets/sheet{i}.xml", "worksheet") for i, _ in numbered)]
        parts = {
            "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            + "".join(f'<Override PartName="/{part}" ContentType="{WORKBOOK_TYPE}.{kind}+xml"/>' for part, kind in kinds) + "</Types>",
            "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
            f'<Relationship Id="rId1" Type="{RELATIONS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
            "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets>'
            + "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>' for i, name in numbered) + "</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
            + "".join(f'<Relationship Id="rId{i}" Type="{RELATIONS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in numbered)
            + "</Relationships>",
        }
        for part, text in parts.items():
            archive.writestr(part, HEAD + text)
    return out.getvalue()
