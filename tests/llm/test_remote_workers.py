"""Check that each job's Python code is serialised with its tasks, so executors do not need the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import evenstep
from tests.helpers import sample_dir

SCRIPT = """
import importlib.util, inspect, sys
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

options = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": 1, "spark.sql.codegen.wholeStage": "false"}
spark = SparkSession.builder.master("local[6]").config("spark.driver.memory", "3g").config(map=options).getOrCreate()
assert spark.sparkContext.range(1).map(lambda _: importlib.util.find_spec("evenstep")).collect() == [None]

sys.path.insert(0, sys.argv[1])
import corpus_pipeline
from evenstep.llm import queries

functions = (function for _, function in inspect.getmembers(queries, inspect.isfunction))
jobs = [corpus_pipeline.run, *(job for job in functions if "data_dir" in inspect.signature(job).parameters)]
with ThreadPoolExecutor(len(jobs)) as pool:
    assert len(jobs) >= 14 and all(pool.map(lambda job: job(spark, sys.argv[2]).toArrow().num_rows, jobs))
"""


def test_all_jobs_run_when_workers_cannot_import_package(tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    args = Path(evenstep.__file__).parents[1], Path(sample_dir()).with_name("sf0.001")
    subprocess.run(
        [sys.executable, "-c", SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=900,
    )
