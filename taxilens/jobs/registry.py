"""All runnable jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from taxilens.jobs import batch, outputs, streams


def _jobs_of(module) -> dict[str, Callable]:
    found = {}
    for name, fn in vars(module).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def writes_output(job: Callable) -> bool:
    """Whether the job writes tables and takes an ``out_dir``."""
    return "out_dir" in inspect.signature(job).parameters
