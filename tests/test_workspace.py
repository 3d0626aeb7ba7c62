import os
import subprocess
import sys
import textwrap

# Writes an intermediate table, stops the session and reads the table again in a new one before the process ends.
SCRIPT = textwrap.dedent("""
    import os
    import sys
    from pyspark.sql import SparkSession
    from viewrec.workspace import materialize

    def session():
        return (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())

    table = materialize(session().range(5), "numbers")
    path = os.path.dirname(table.inputFiles()[0])
    session().stop()
    print("ROWS", session().read.parquet(path).count())
""")


def test_intermediate_tables_go_when_the_process_ends(tmp_path):
    script, shared = tmp_path / "job.py", tmp_path / "shared"
    script.write_text(SCRIPT)
    (shared / "of-another-job").mkdir(parents=True)
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    out = subprocess.run([sys.executable, str(script), str(shared)], check=True, env=env,
                         capture_output=True, text=True, timeout=300).stdout
    assert "ROWS 5" in out
    left = [name for _, folders, files in os.walk(shared) for name in folders + files]
    assert "of-another-job" in left and not [name for name in left if name.startswith("numbers-")]
