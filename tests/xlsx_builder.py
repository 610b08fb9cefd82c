"""Assemble minimal ``.xlsx`` files with ``zipfile`` for the workbook tests.

A cell is given as a tuple ``(kind, payload)``:
``("s", text)`` shared string, ``("inline", text)`` inline string,
``("rich", [run, ...])`` rich-text shared string, ``("n", "123")`` number,
``("f", (formula, cached text))`` formula with a cached string value,
``("e", "#N/A")`` error cell, or ``None`` for an omitted cell.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG = "http://schemas.openxmlformats.org/package/2006/relationships"
_WS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
_SST = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"
_DOC = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _t(text: str) -> str:
    return f'<t xml:space="preserve">{escape(text)}</t>'


def build_xlsx(sheets: list[tuple[str, list[list]]], first_part: str = "sheet2.xml") -> bytes:
    """Workbook bytes; the first sheet in workbook order is stored as ``first_part``."""
    shared: list[str] = []
    index: dict[str, int] = {}

    def share(xml: str) -> int:
        if xml not in index:
            index[xml] = len(shared)
            shared.append(xml)
        return index[xml]

    parts = {}
    names = [first_part] + [f"sheet{i + 3}.xml" for i in range(len(sheets) - 1)]
    for (_, rows), part in zip(sheets, names):
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, cell in enumerate(row):
                if cell is None:
                    continue
                ref = f"{_col(c)}{r}"
                kind, payload = cell
                if kind == "s":
                    cells.append(f'<c r="{ref}" t="s"><v>{share(_t(payload))}</v></c>')
                elif kind == "rich":
                    runs = "".join(f"<r>{_t(p)}</r>" for p in payload)
                    cells.append(f'<c r="{ref}" t="s"><v>{share(runs)}</v></c>')
                elif kind == "inline":
                    cells.append(f'<c r="{ref}" t="inlineStr"><is>{_t(payload)}</is></c>')
                elif kind == "n":
                    cells.append(f'<c r="{ref}"><v>{payload}</v></c>')
                elif kind == "f":
                    formula, cached = payload
                    cells.append(f'<c r="{ref}" t="str"><f>{escape(formula)}</f><v>{escape(cached)}</v></c>')
                elif kind == "e":
                    cells.append(f'<c r="{ref}" t="e"><v>{escape(payload)}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        parts[part] = f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{_MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'
    sheet_xml = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{_WS}" Target="worksheets/{part}"/>' for i, part in enumerate(names)
    )
    rels += f'<Relationship Id="rIdS" Type="{_SST}" Target="sharedStrings.xml"/>'
    sst = "".join(f"<si>{x}</si>" for x in shared)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", f'<?xml version="1.0"?><Relationships xmlns="{_PKG}"><Relationship Id="r1" Type="{_DOC}" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook xmlns="{_MAIN}" xmlns:r="{_R}"><sheets>{sheet_xml}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{_PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst xmlns="{_MAIN}">{sst}</sst>')
        for part, xml in parts.items():
            z.writestr(f"xl/worksheets/{part}", xml)
    return buf.getvalue()
