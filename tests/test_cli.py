"""The command-line word count: arguments, replaced output, refusals and exit status."""

from __future__ import annotations

import os

from linework.plans import cli


def test_cli_counts_replaces_and_refuses(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as handle:
        handle.write("b a\na\n\n")
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "stale.txt"), "w", encoding="utf-8") as handle:
        handle.write("old\n")
    assert cli.run(["--input", src, "--output", out, "--format", "text"], spark) == 0
    assert [r.value for r in spark.read.text(out).collect()] == ["\t1", "a\t2", "b\t1"]
    assert not os.path.exists(os.path.join(out, "stale.txt"))

    assert cli.run(["--input", src, "--output", os.path.join(src, "nested"), "--format", "text"], spark) == 1
    assert not os.path.exists(os.path.join(src, "nested"))
    assert cli.run(["--input", os.path.join(workdir, "missing"), "--output", out, "--format", "text"], spark) == 1
    assert cli.run(["--output", out], spark) != 0


def test_process_exit_status(workdir):
    import subprocess
    import sys

    src = os.path.join(workdir, "in")
    os.makedirs(src)
    refused = subprocess.run(
        [sys.executable, "-m", "linework.plans.cli", "--input", src, "--output", os.path.join(src, "out")],
        capture_output=True, text=True, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert refused.returncode == 1 and "inside input" in refused.stderr
    missing = subprocess.run([sys.executable, "-m", "linework.plans.cli"], capture_output=True, text=True,
                             cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert missing.returncode == 2
