"""Plan shape: built-in expressions only, filters at the scan, no pair explosion."""

from conftest import data_dir
from renalwatch import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_cartesian_or_nested_loop(spark):
    d = data_dir("sf0.001")
    for name in ("aki_events", "monitoring_compliance", "vanc_appropriateness", "readmission_by_aki",
                 "aki_with_context", "risky_pair_outcomes", "baseline_creatinine", "notes_context"):
        text = plan(getattr(jobs, name)(spark, d))
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert node not in text, (name, node)


def test_lookback_reaches_the_scan(spark):
    text = plan(jobs.daily_drug_summary(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(admin_ts,2018-02-01T00:00)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(jobs.vanc_iv_starts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<encounter_key:bigint,medication_key:bigint,admin_ts:timestamp_ntz>" in text


def scanned(df) -> list[str]:
    """File names of the relations the optimized plan reads, one per scan."""
    out = []
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves().iterator()
    while leaves.hasNext():
        leaf = leaves.next()
        if leaf.nodeName() == "LogicalRelation":
            out.append(leaf.relation().location().rootPaths().head().getName())
    return sorted(out)


def test_injury_reads_each_table_once(spark):
    df = jobs.aki_events(spark, data_dir("sf0.001"))
    assert scanned(df) == ["lab_component.parquet", "lab_result.parquet", "med_admin.parquet", "medication.parquet"]
    assert "SortMergeJoin" not in plan(df)


def test_deescalation_reads_lab_results_once(spark):
    files = scanned(jobs.vanc_appropriateness(spark, data_dir("sf0.001")))
    assert files.count("lab_result.parquet") == 1
    # Episodes use the lookback, vancomycin starts all history: two dose scans.
    assert files.count("med_admin.parquet") == 2
