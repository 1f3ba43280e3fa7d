"""The library stands alone: it imports nothing outside itself but Spark and the data stack."""

from __future__ import annotations

import ast
import pathlib

LIBRARY = pathlib.Path(__file__).resolve().parent.parent / "linework"
ALLOWED = {"linework", "pyspark", "pandas", "pyarrow", "numpy", "tokenizers", "zstandard", "__future__"}


def test_library_imports_only_itself_spark_and_the_standard_library():
    import sys

    stdlib = set(sys.stdlib_module_names)
    for path in LIBRARY.rglob("*.py"):
        for node in ast.walk(ast.parse(path.read_text())):
            if isinstance(node, ast.Import):
                roots = [alias.name.split(".")[0] for alias in node.names]
            elif isinstance(node, ast.ImportFrom) and node.level == 0:
                roots = [node.module.split(".")[0]]
            else:
                continue
            for root in roots:
                assert root in ALLOWED or root in stdlib, f"{path.name} imports {root}"
