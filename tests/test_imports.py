"""Every module imports without a running Spark session."""

from __future__ import annotations

import os
import subprocess
import sys


def test_modules_import_without_a_session():
    code = (
        "import importlib, pkgutil, farebox\n"
        "for m in pkgutil.walk_packages(farebox.__path__, 'farebox.'):\n"
        "    if not m.name.endswith('__main__'):\n"
        "        importlib.import_module(m.name)\n"
        "from pyspark import SparkContext\n"
        "assert SparkContext._active_spark_context is None\n"
        "print('ok')\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr
    assert out.stdout.strip() == "ok"
