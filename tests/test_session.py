"""The work folder of a plain local session, in a process of its own: a session's settings can't be taken back."""

import os
import subprocess
import sys

JOB = """
from phrasekit.session import local_session, materialized, work_dir
spark = local_session(cores=1, shuffle_partitions=1)
assert materialized(spark.range(3), "rows").count() == 3
assert work_dir(spark) == work_dir(spark)
print("written under", work_dir(spark))
"""


def test_session_without_settings_writes_to_a_private_folder(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": root}
    run = subprocess.run([sys.executable, "-c", JOB], env=env, capture_output=True, text=True, timeout=300)
    assert run.returncode == 0, run.stderr
    assert "written under" in run.stdout
