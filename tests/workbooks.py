"""Helpers for building XLSX test workbooks from hand-written sheet XML."""

import io
import zipfile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format whose literals resemble date tokens.
STYLES_XML = """<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;\\h"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>"""


def make_inline_row(*texts):
    return (
        "<row>"
        + "".join(f'<c t="inlineStr"><is><t>{text}</t></is></c>' for text in texts)
        + "</row>"
    )


def workbook(sheets, shared_strings="", date1904=False):
    """Build XLSX bytes from ``sheets`` (name to row XML, in tab order). Sheet parts are numbered in reverse."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    relationships = {
        f"s{n}": ("worksheet", f"/xl/worksheets/sheet{n}.xml")
        for n in sheet_ids.values()
    }
    relationships |= {
        "text": ("sharedStrings", "sharedStrings.xml"),
        "look": ("styles", "styles.xml"),
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="s{n}"/>'
        for name, n in sheet_ids.items()
    )
    parts = {
        "_rels/.rels": _relations({"main": ("officeDocument", "xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": _relations(relationships),
        "xl/workbook.xml": _make_xml_part(
            "workbook",
            f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheets_xml}</sheets>',
        ),
        "xl/sharedStrings.xml": _make_xml_part("sst", shared_strings),
        "xl/styles.xml": _make_xml_part("styleSheet", STYLES_XML),
    }
    for name, rows in sheets.items():
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = _make_xml_part(
            "worksheet", f"<sheetData>{rows}</sheetData>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _make_xml_part(tag, content):
    return f'<{tag} xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{content}</{tag}>'


def _relations(relationships):
    elements = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"
