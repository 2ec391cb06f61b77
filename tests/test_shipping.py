"""Scoring in a session that starts where the package cannot be imported by workers."""

import os
import subprocess
import sys

from conftest import data_root

PROGRAM = """
import sys
sys.path.insert(0, {package!r})
from pyspark.sql import SparkSession
from workforce_analytics.plans import queries
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert queries.score_attrition(spark, {root!r}).filter("probability is not null").count() > 0
"""


def test_workers_need_no_installed_package(tmp_path):
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    program = PROGRAM.format(package=package, root=data_root("sf0.001"))
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
