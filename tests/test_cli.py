"""The command-line entry runs the whole job in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path


def run_etl(source: str, warehouse: str) -> dict[str, str]:
    """Rows per table after one run in a process of its own."""
    root = Path(__file__).resolve().parents[1]
    env = dict(os.environ, PYTHONPATH=str(root))
    done = subprocess.run(
        [
            sys.executable, "-m", "tunestar", "run_etl",
            os.path.join(source, "log_files.parquet"), os.path.join(source, "song_files.parquet"), warehouse,
        ],
        capture_output=True, text=True, timeout=600, env=env, cwd=tempfile.mkdtemp(prefix="tunestar-cwd-"),
    )
    assert done.returncode == 0, done.stderr[-2000:]
    counts = dict(line.split("\t") for line in done.stdout.strip().splitlines() if "\t" in line)
    return counts


def test_run_etl_twice_on_one_warehouse(sf0001):
    warehouse = os.path.join(tempfile.mkdtemp(prefix="tunestar-cli-"), "wh")
    counts = run_etl(sf0001, warehouse)
    assert run_etl(sf0001, warehouse) == counts
    assert set(counts) == {"stg_events", "stg_songs", "time", "artists", "songs", "users", "songplays"}
    assert int(counts["songplays"]) > 0
