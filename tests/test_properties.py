"""Laws of the stop detector on generated reports, and plan checks."""
from hypothesis import strategies as st
from roadsense.plans import reports

# Generated trajectories: a few vehicles, two segments, positions drawn from
# a tiny set so that runs of equal positions are common.
report = st.tuples(st.integers(0, 2), st.integers(0, 1), st.sampled_from([100, 100, 100, 200]))


def test_batch_plans_have_no_python(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    for name in ("speed_alerts", "stop_alerts", "section_speed_alerts", "zone_section_alerts",
                 "ingest_reports", "late_reports"):
        plan = getattr(reports, name)(spark, path)._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_speed_filter_reaches_the_scan(spark, data_dir):
    plan = reports.speed_alerts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "GreaterThan(spd,90)" in plan
    assert "ReadSchema: struct<time:int,vid:int,spd:int,xway:int>" in plan
