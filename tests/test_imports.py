"""The library can be imported before a Spark session exists."""

import subprocess
import sys
from pathlib import Path

IMPORT_ALL = """
import importlib, pkgutil, revisio
for module in pkgutil.walk_packages(revisio.__path__, "revisio."):
    importlib.import_module(module.name)
"""


def test_every_module_imports_without_a_session():
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", IMPORT_ALL], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
