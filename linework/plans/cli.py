"""Command-line word count: ``python -m linework.plans.cli --input IN --output OUT``.

The input is a line table (Parquet with a ``line`` column) or, with
``--format text``, a file, folder or several of them holding plain text. The
output folder is replaced by ``token<TAB>n`` lines in token byte order. An
output inside the input is refused before anything is written, and every
failure ends the process with a non-zero status.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from linework.operators import tokens
from linework.plans.words import write_counts
from linework.sinks.text import OutputOverlapsInput
from linework.sources.lines import read_line_table


def _plain(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return os.path.abspath(path) if "://" not in path else path.rstrip("/")


def refuse_nested(inputs: list[str], output: str) -> None:
    """Raise when ``output`` equals or lies inside one of ``inputs``."""
    out = _plain(output)
    for path in inputs:
        src = _plain(path)
        if out == src or out.startswith(src.rstrip("/") + "/"):
            raise OutputOverlapsInput(f"output {output!r} lies inside input {path!r}")


def count_words(spark: SparkSession, inputs: list[str], output: str | None, fmt: str = "parquet") -> DataFrame:
    """Word count over ``inputs``; with ``output``, write it there (replacing the folder)."""
    if output:
        refuse_nested(inputs, output)
    if fmt == "parquet":
        lines = spark.read.parquet(*inputs).select("line")
    elif fmt == "text":
        lines = spark.read.option("recursiveFileLookup", "true").text(inputs).withColumnRenamed("value", "line")
    else:
        raise ValueError(f"unknown input format {fmt!r}")
    counts = tokens.word_count(lines)
    if output:
        write_counts(counts, output)
    return counts


def word_count_cli(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The command-line word count applied to the ``word_lines`` table of ``tables_dir``."""
    path = os.path.join(tables_dir, "word_lines.parquet")
    if output:
        refuse_nested([path], output)
    counts = tokens.word_count(read_line_table(spark, tables_dir, "word_lines", ["line"]))
    if output:
        write_counts(counts, output)
    return counts


def parse_args(argv: list[str]) -> argparse.Namespace:
    """Parse the word count's command line."""
    parser = argparse.ArgumentParser(prog="linework-wordcount", description=__doc__.splitlines()[0])
    parser.add_argument("--input", "-i", required=True, action="append", help="input path; repeat for several")
    parser.add_argument("--output", "-o", required=True, help="output folder, replaced")
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    return parser.parse_args(argv)


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    """Run the word count; 0 on success, 1 on any failure (reported on stderr)."""
    try:
        args = parse_args(argv)
    except SystemExit as exit_:
        return exit_.code if isinstance(exit_.code, int) else 2
    try:
        refuse_nested(args.input, args.output)
        session = spark or SparkSession.builder.appName("linework-wordcount").getOrCreate()
        count_words(session, args.input, args.output, args.format)
    except Exception as error:  # every failure becomes a non-zero exit status
        print(f"word count failed: {error}", file=sys.stderr)
        return 1
    return 0


def main() -> None:
    """Console entry point: run with the process arguments and exit with the status."""
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
