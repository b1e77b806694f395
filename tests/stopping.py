"""Simulate a job crash after a table's files are written but before they are committed."""

from contextlib import contextmanager
from unittest.mock import patch

from panelytics.sources.files import HadoopPath


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(table: str):
    original_create_text = HadoopPath.create_text

    def crash_on_commit(path: HadoopPath, text: str) -> None:
        if f"/{table}/_commits/" in path.qualified():
            raise SimulatedCrash(table)
        original_create_text(path, text)

    with patch.object(HadoopPath, "create_text", crash_on_commit):
        yield
