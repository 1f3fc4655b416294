"""Write small Office Open XML workbooks for tests, with the features the decoder must handle."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _cell(ref: str, value, shared: dict) -> str:
    """Cell XML; value kinds: str (shared string), ('inline', s), ('rich', [runs]), ('f', formula, cached),
    ('b', bool), ('e', code), numbers, None (skipped)."""
    if isinstance(value, str):
        idx = shared.setdefault(value, len(shared))
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    kind = value[0]
    if kind == "inline":
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value[1])}</t></is></c>'
    if kind == "rich":
        runs = "".join(f"<r><rPr><b/></rPr><t>{escape(t)}</t></r>" for t in value[1])
        idx = shared.setdefault(("rich", tuple(value[1])), len(shared))
        return f'<c r="{ref}" t="s"><v>{idx}</v></c>'
    if kind == "f":
        cached = "" if value[2] is None else f"<v>{value[2]}</v>"
        return f'<c r="{ref}"><f>{escape(value[1])}</f>{cached}</c>'
    if kind == "e":
        return f'<c r="{ref}" t="e"><v>{escape(value[1])}</v></c>'
    raise ValueError(value)


def workbook_bytes(sheets, part_offset: int = 6) -> bytes:
    """``sheets``: list of (name, rows); rows are lists of values (None skips a cell) or (row_num, values).

    Sheet parts are numbered from ``part_offset`` and sheet ids from 3, so
    neither matches the workbook order.
    """
    shared: dict = {}
    parts = {}
    for n, (name, rows) in enumerate(sheets):
        xml_rows = []
        for i, row in enumerate(rows):
            row_num, values = row if isinstance(row, tuple) else (i + 1, row)
            cells = "".join(_cell(f"{col_name(c)}{row_num}", v, shared) for c, v in enumerate(values) if v is not None)
            xml_rows.append(f'<row r="{row_num}">{cells}</row>')
        parts[f"xl/worksheets/sheet{part_offset + n}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
        )
    sis = []
    for key in sorted(shared, key=shared.get):
        if isinstance(key, tuple):
            sis.append("<si>" + "".join(f"<r><t>{escape(t)}</t></r>" for t in key[1]) + "<rPh><t>x</t></rPh></si>")
        else:
            sis.append(f'<si><t xml:space="preserve">{escape(key)}</t></si>')
    sheet_list = "".join(
        f'<sheet name="{escape(name)}" sheetId="{n + 3}" r:id="rId{n + 1}"/>' for n, (name, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{n + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{part_offset + n}.xml"/>'
        for n in range(len(sheets))
    )
    rels += f'<Relationship Id="rIdS" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}"><Relationship Id="r1" Type="{REL}/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{sheet_list}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{MAIN}">{"".join(sis)}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()


def golden_workbook(ficticio=(50000, 25000, 5000), extra_sheet=True) -> bytes:
    headers = ["Cod", "Itens / Período", "Segmentos", "File_Paths", "Jan/25", "Fev/25"]
    jan = {"RESULTADO": (150000, 75000, 30000), "CONTABIL": (100000, 50000, 25000), "FICTICIO": ficticio,
           "SALDO_MEDIO": (10, 10, 10), "SALDO_PONTA": (20, 20, 20)}
    sheets = []
    for name, amounts in jan.items():
        rows = [headers]
        for i, (cod, seg) in enumerate([(1001, "Empresas I"), (1002, "Select"), (1003, "Prospera")]):
            feb = -250.5 if cod == 1001 and name in ("RESULTADO", "CONTABIL") else None
            rows.append([cod, ("inline", f"Linha {cod}"), seg, None, amounts[i], feb])
        sheets.append((name, rows))
    if extra_sheet:
        sheets.insert(2, ("Notas", [[("rich", ["Observa", "ções"])]]))
    return workbook_bytes(sheets)
