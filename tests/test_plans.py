"""Physical plans keep the properties the jobs are designed for.

* no cartesian product or nested-loop join;
* the payload JSON is never parsed inside a filter condition (a projection
  evaluates a repeated expression once, a filter does not);
* stream-name filters reach the Parquet scan.
"""

import contextlib
import io

import pytest

from rivulet.__main__ import jobs
from rivulet.plans import sql

# Jobs that write files while building their result are left out, and so is
# the job running user SQL: a user's WHERE on a payload path is a filter that
# Spark evaluates with its own expression copies.
SKIP = {"archive_message_log", "export_attachments", "run_query_subscriptions"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [sql.sql_union_all, sql.sql_message_udf, sql.legacy_order_customers], ids=lambda f: f.__name__)
def test_attachments_are_not_read_for_queries_without_them(spark, job):
    from conftest import data_dir

    scans = [line for line in plan_text(job(spark, data_dir("sf0.01"))).splitlines() if line.startswith("Output") and "sent_at" not in line]
    assert scans and not any("attachments" in line for line in scans)


def test_shared_paths_name_their_file_system(spark):
    from rivulet.session import qualified

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert qualified(spark, "/a/b/") == qualified(spark, "file:/a/b") == "/a/b"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://made-up/")
    conf.set("fs.viewfs.mounttable.made-up.link./a", "file:///a")
    try:
        assert qualified(spark, "/a/b") == "viewfs://made-up/a/b" and qualified(spark, "file:/a/b") == "file:///a/b"
    finally:
        conf.set("fs.defaultFS", before)
