"""Plan shape: built-in jobs stay in the JVM, scans read only needed columns, hot keys are split."""

from __future__ import annotations

import contextlib
import io

import pytest

from tallyflow.plans import messages, readings, text

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "job, columns",
    [
        (readings.field_count, "struct<line:string>"),
        (text.word_count, "struct<line:string>"),
        (messages.offset_gap_report, "struct<topic_partition:int,kafka_offset:bigint>"),
        (messages.message_counts_by_name, "struct<topic_partition:int,kafka_offset:bigint,payload:string>"),
    ],
)
def test_scans_read_only_needed_columns(spark, sf001, job, columns):
    plan = plan_text(job(spark, sf001))
    schemas = {line.split("ReadSchema: ")[1].strip() for line in plan.splitlines() if "ReadSchema: " in line}
    assert schemas == {columns}


@pytest.mark.parametrize("job", [readings.running_max_by, text.running_word_count, messages.name_inactivity_alerts])
def test_running_scans_split_keys_by_order_range(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(_scan_key" in line]
    assert windows and all("_bucket" in w for w in windows)


def test_spread_only_for_under_split_scans(spark, scratch):
    from tallyflow.sources.tables import load_table

    slots = spark.sparkContext.defaultParallelism
    many = f"{scratch}/many"
    spark.range(slots * 1000).repartition(slots * 2).write.parquet(f"{many}/t.parquet")
    assert "Exchange" not in plan_text(load_table(spark, many, "t", spread=True, spread_by=("id",)))
    one = f"{scratch}/one"
    spark.range(1000).coalesce(1).write.parquet(f"{one}/t.parquet")
    spread = plan_text(load_table(spark, one, "t", spread=True, spread_by=("id",)))
    assert "hashpartitioning(id" in spread
