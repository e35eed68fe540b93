"""Serialization checks. This package is not installed on executors, so task code must be pickled by value."""

import importlib
import pkgutil
import subprocess
import sys

from pyspark import cloudpickle

EXECUTOR_SCRIPT = "import pickle, sys; sys.modules['speechprep'] = None; pickle.load(sys.stdin.buffer)"


def assert_pickled_by_value(*packages: str) -> None:
    """Assert that the subpackages' functions and their dependencies unpickle without importing speechprep."""
    functions = []
    for package in (importlib.import_module(f"speechprep.{name}") for name in packages):
        for _, module_name, _ in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            callables = filter(
                callable, vars(importlib.import_module(module_name)).values()
            )
            functions += [
                obj
                for obj in callables
                if obj.__module__ == module_name and not isinstance(obj, type)
            ]
    subprocess.run(
        [sys.executable, "-c", EXECUTOR_SCRIPT],
        input=cloudpickle.dumps(functions),
        check=True,
    )
