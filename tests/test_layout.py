"""The library and its tests stand alone."""

from __future__ import annotations

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def _imports(path: Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names.update(a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_sales_library_imports_only_spark_and_the_standard_library():
    allowed = {"fareline", "pyspark", "__future__"}
    import sys

    stdlib = set(sys.stdlib_module_names)
    for path in (ROOT / "fareline").rglob("*.py"):
        if "llm" in path.parts:
            continue
        extra = {m for m in _imports(path) if m not in allowed and m not in stdlib}
        assert not extra, (path, extra)
