"""Order sources: scanning the eight tables and reducing them to one record shape."""

from martwright.sources.assemble import (
    SOURCE_LABELS,
    assemble_catalog_source,
    assemble_external_source,
    assemble_normalized_source,
    assembled_sources,
    conform,
    conform_wide_source,
    tagged_sources,
    union_sources,
)
from martwright.sources.tables import SourceTables, empty_sources, scan_source, scan_sources

__all__ = [
    "SOURCE_LABELS",
    "SourceTables",
    "assemble_catalog_source",
    "assemble_external_source",
    "assemble_normalized_source",
    "assembled_sources",
    "conform",
    "conform_wide_source",
    "empty_sources",
    "scan_source",
    "scan_sources",
    "tagged_sources",
    "union_sources",
]
