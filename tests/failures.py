"""Fault injection helpers: crash a job at a chosen point and detect which files it modified."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` right after invocation number ``call`` completes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_after_call(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(call_counter) == call:
            raise SimulatedCrash(method)
        return result

    with patch.object(owner, method, crash_after_call):
        yield


def file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
