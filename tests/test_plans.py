"""Physical plans: filters reach the scan, windows are partitioned, no Python in hot paths."""
from basketry.plans import retail


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _rows_into_one_task(plan):
    """Exchanges into a single task, but for those of one total for each range of a global order."""
    lines = plan.splitlines()
    into_one = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    return [lines[i + 1] for i in into_one if "HashAggregate(keys=[__part#" not in lines[i + 1]]


def test_scan_where_pushes_nested_predicates(spark, small_dir):
    plan = _plan(retail.store_weeks_scan_where(spark, small_dir))
    assert "PushedFilters: [IsNotNull(_tenant.store), IsNotNull(timestamp), GreaterThan(_tenant.store,10)" in plan


def test_panel_features_reads_only_needed_fields_and_fuses_windows(spark, small_dir):
    df = retail.retail_panel_features(spark, small_dir)
    plan = _plan(df)
    assert plan.count("Window [") == 1
    assert "ReadSchema: struct<_id:string,timestamp:timestamp,_tenant:struct<" in plan
    assert "SinglePartition" not in plan
