"""Sources and sinks: files, JDBC databases, the legacy text export, scratch space."""

from fareline.sources import files, literal, scratch

__all__ = ["files", "literal", "scratch"]
