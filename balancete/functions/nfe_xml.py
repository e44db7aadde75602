"""Parse electronic invoice (NF-e) XML.

Spark's built-in XML functions either fail the job on one malformed document or miss errors such
as text after the root element, so documents are parsed in Python, one Arrow batch at a time.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from balancete.functions.columns import ColumnOrName

# NF-e (parent, child) element names for the issuer's tax id, the issue time and the total.
NFE_ELEMENTS = {
    "cnpj": ("emit", "CNPJ"),
    "issued_at": ("ide", "dhEmi"),
    "total": ("ICMSTot", "vNF"),
}


class _NoDoctypeTreeBuilder(ElementTree.TreeBuilder):
    """Tree builder that rejects DOCTYPE declarations to prevent entity injection."""

    def doctype(self, name: str, pubid: str | None, system: str | None) -> None:
        raise ValueError("DOCTYPE is not allowed")


def _extract_element_texts(content: bytes | None) -> dict[str, str | None] | None:
    try:
        root = ElementTree.fromstring(
            content or b"", ElementTree.XMLParser(target=_NoDoctypeTreeBuilder())
        )
    except (ElementTree.ParseError, ValueError, LookupError):
        return None
    document = ElementTree.Element("document")
    document.append(root)
    return {
        field: document.findtext(f".//{{*}}{parent}/{{*}}{child}", "").strip() or None
        for field, (parent, child) in NFE_ELEMENTS.items()
    }


def _parse_batch(contents: pa.Array) -> pa.Array:
    records = [_extract_element_texts(content.as_py()) for content in contents]
    return pa.array(
        records, pa.struct([(field, pa.string()) for field in NFE_ELEMENTS])
    )


def parse_nfe_elements(content: ColumnOrName) -> Column:
    """Extract the `NFE_ELEMENTS` fields into a struct, matching at any depth and in any namespace.

    Return null unless the content is a single well-formed document without a DOCTYPE.
    """
    schema = ", ".join(f"{field} string" for field in NFE_ELEMENTS)
    return arrow_udf(_parse_batch, schema)(content)
