"""Helpers for building small .xlsx test files cell by cell."""

import zipfile

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date, 2 a custom datetime, and 3 a number whose unit suffix contains "d".
STYLES = f"""<styleSheet {MAIN_XMLNS}>
    <numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd\\ h:mm"/>
             <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


def text(value):
    return f'<c t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def number(value, attributes=""):
    return f"<c {attributes}><v>{value}</v></c>"


def write_workbook(path, sheets, shared=(), properties=""):
    parts = {
        "styles": STYLES,
        "sharedStrings": f"<sst {MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared)}</sst>",
    }
    relationships = [
        f'<Relationship Id="{part}" Type="{RELATIONSHIPS_NS}/{part}" Target="{part}.xml"/>'
        for part in parts
    ]
    for name, rows in sheets.items():
        rows_xml = "".join(f"<row>{row}</row>" for row in rows)
        parts[name] = (
            f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData><pageMargins/></worksheet>"
        )
        relationships.append(
            f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/{name}.xml"/>'
        )
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    contents = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts["workbook"] = (
        f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{contents}</workbook>'
    )
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{''.join(relationships)}</Relationships>",
        )
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}.xml", xml)
