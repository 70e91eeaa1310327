"""Properties of the operators over generated lines, and plan checks."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from larder.operators.ingest import reject_lines, type_lines
from larder.plans import menu_analytics, weather
from larder.sources.contracts import contract_from_ddl

CONTRACT = contract_from_ddl("t", "id INT, name STRING, qty BIGINT, price DOUBLE")

cell = st.one_of(st.sampled_from(["", "1", "-2", "+3", "x", "1.5", "2147483648", ' 4', '""', '"a,b"', '"q""q"']),
                 st.text(alphabet="ab ,\"9", max_size=5))
line = st.lists(cell, min_size=0, max_size=6).map(",".join)


def _frame(spark, lines, partitions):
    rows = [("f.csv", i + 1, dt.datetime(2020, 1, 1), x) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string") \
        .repartition(partitions)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(line, min_size=1, max_size=30), partitions=st.integers(1, 5))
def test_typing_is_partition_independent_and_total(spark, lines, partitions):
    one = _frame(spark, lines, 1)
    many = _frame(spark, lines, partitions)
    typed_one = sorted(map(str, type_lines(one, CONTRACT).collect()))
    typed_many = sorted(map(str, type_lines(many, CONTRACT).collect()))
    assert typed_one == typed_many
    kept = {r.line_no for r in type_lines(many, CONTRACT).collect()}
    rejected = {r.line_no: r.reason for r in reject_lines(many, CONTRACT, "t").collect()}
    for i, text in enumerate(lines, start=1):
        assert i in kept or rejected.get(i) in ("empty", "field_count")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for job in (menu_analytics.flat_menu_items, menu_analytics.price_stats_per_dish, weather.station_gaps):
        plan = _plan(job(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_flag_filter_is_pushed_into_the_scan(spark, small_dir):
    plan = _plan(weather.tornado_counts(weather.weather(spark, small_dir, ["month", "tornado"])))
    assert "PushedFilters: [IsNotNull(tornado), EqualTo(tornado,true)]" in plan
    assert "ReadSchema: struct<month:string,tornado:boolean>" in plan
