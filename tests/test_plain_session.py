"""Jobs that write run on PySpark without any settings of its own."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from ordertally.plans import views
from ordertally.session import build_session
spark = build_session(master="local[2]", conf={"spark.sql.shuffle.partitions": "2"})
assert spark.conf.get("spark.checkpoint.dir", None) is None
print("rows", views.compact_revenue_view(spark, sys.argv[1]).count())
"""


def test_a_writing_job_needs_no_settings(sf001, tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    done = subprocess.run([sys.executable, "-c", JOB, sf001], env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0 and "rows " in done.stdout, done.stderr[-2000:]
