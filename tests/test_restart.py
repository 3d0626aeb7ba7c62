import os
import subprocess
import sys
import textwrap

# Runs two Spark applications one after the other: the first creates the
# bucketed people table and stops, the second opens it by name.
SCRIPT = textwrap.dedent("""
    import sys
    from pyspark.sql import SparkSession
    from viewrec.plans import people
    step, csv_path, location, warehouse = sys.argv[1:5]
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.warehouse.dir", warehouse).getOrCreate())
    if step == "create":
        people.csv_to_bucketed_table(spark, csv_path, location, "people")
    else:
        table = people.reopen_people_table(spark, location, "people")
        desc = " ".join(f"{r[0]}={r[1]}" for r in spark.sql("DESCRIBE TABLE EXTENDED people").collect())
        plan = people.bucketed_age_counts(spark, "people")._jdf.queryExecution().executedPlan().toString()
        print("ROWS", sorted(((r.name, r.age) for r in table.collect()), key=repr))
        print("BUCKETS", "Num Buckets=20" in desc, "Exchange" in plan)
    spark.stop()
""")


def test_table_survives_application_restart(tmp_path):
    csv_dir = tmp_path / "people"
    csv_dir.mkdir()
    # made-up people lines for the test, one of them with a bad age
    (csv_dir / "part-0.csv").write_text("name age\nann,31\nbo,oops\n,7\ncy,31\n", encoding="utf-8")
    script = tmp_path / "step.py"
    script.write_text(SCRIPT)
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    args = [str(csv_dir), str(tmp_path / "table"), str(tmp_path / "warehouse")]
    subprocess.run([sys.executable, str(script), "create", *args], check=True, env=env,
                   capture_output=True, timeout=300)
    out = subprocess.run([sys.executable, str(script), "open", *args], check=True, env=env,
                         capture_output=True, text=True, timeout=300).stdout
    assert "ROWS [('ann', 31), ('bo', None), ('cy', 31), (None, 7)]" in out
    assert "BUCKETS True False" in out
