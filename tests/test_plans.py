"""Plan checks: no Python evaluation in batch jobs, and no window that
gathers a whole table into one partition (the only windows without a
partition key run over the per-slice summary of the numbering plans)."""

import contextlib
import inspect
import io
import re

import pytest

from slotwise.operators import (audit, availability, changes, contacts, history, listings, messages,
                                sessions, validation)
from slotwise.sources.tables import read_requests, scan_table

PYTHON_NODES = ["ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas"]
READ_ONLY_MODULES = [listings, history, contacts, validation, availability, sessions, audit]
WRITING_JOBS = {"chat_inbox_export_job", "export_json_job", "require_fields_job"}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def unpartitioned_windows(plan: str) -> list[str]:
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [s for s in specs if re.search(r" (ASC|DESC)( NULLS (FIRST|LAST))?$", s)]


def check(plan: str) -> None:
    for node in PYTHON_NODES:
        assert node not in plan, node
    for spec in unpartitioned_windows(plan):
        assert "_slice" in spec, spec


def _jobs():
    for module in READ_ONLY_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__ and name not in WRITING_JOBS:
                yield pytest.param(fn, id=name)
    for name in ("booking_notifications_job", "render_reminders_job", "review_links_job"):
        yield pytest.param(getattr(messages, name), id=name)


@pytest.mark.parametrize("job", list(_jobs()))
def test_read_only_job_plans(spark, sf0001, job):
    check(plan_of(job(spark, sf0001)))


def test_change_plans(spark, sf0001):
    actions = read_requests(spark, sf0001, "admin_actions")
    appts = scan_table(spark, sf0001, "appointments")
    approved = scan_table(spark, sf0001, "approved_appointments")
    slots = scan_table(spark, sf0001, "slots")
    customers = scan_table(spark, sf0001, "customers")
    calls = scan_table(spark, sf0001, "call_requests")
    posts = read_requests(spark, sf0001, "form_posts")
    frames = [*changes.approve_appointments(actions, appts, approved),
              *changes.cancel_appointments(actions, appts, slots),
              *changes.admin_action_replay(actions, appts, approved, slots, calls),
              *changes.register_callbacks(posts, customers, calls),
              *changes.book_appointments(read_requests(spark, sf0001, "booking_requests"), slots, appts,
                                         customers)]
    for df in frames:
        check(plan_of(df))


def test_window_check_detects_single_partition_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_of(df))
    df = spark.range(10).withColumn("n", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not unpartitioned_windows(plan_of(df))
