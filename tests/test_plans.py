"""Plan shape: built-in expressions only, scans pruned and pushed down."""

from tablescope.plans import profiles as P
from tablescope.plans import uploads as U


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf0001):
    for fn in (P.numeric_quantiles_of, P.top_values_of, P.correlation_matrix_of, P.binned_target_mean_of,
               U.upload_numeric_profiles):
        plan = _plan(fn(spark, sf0001))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_column_pruning_reaches_scan(spark, sf0001):
    plan = _plan(P.equal_width_bins_of(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<support_minutes:double>" in s for s in scans)


def _jobs(spark, group, action):
    sc = spark.sparkContext
    sc.setJobGroup(group, group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_columns(spark):
    from tablescope.operators import columns, correlate, stats
    from tablescope.operators.dataset import from_table

    def run(k, tag):
        rows = [tuple(float((i * (j + 3)) % 17) for j in range(k)) for i in range(200)]
        df = spark.createDataFrame(rows, ", ".join(f"c{j} double" for j in range(k)))
        ds = from_table(df, f"t{k}")
        return _jobs(spark, tag, lambda: (columns.column_profile(ds).collect(), stats.quantiles(ds).collect(),
                                          correlate.correlation_matrix(ds).collect()))

    assert run(3, "cols3") == run(12, "cols12")


def test_windows_are_partitioned(spark, sf0001):
    """Every window has partition columns: the first item of its spec is a
    partition column, not a sort key or the frame."""
    seen = 0
    for fn in (P.top_values_of, P.numeric_quantiles_of, P.top_correlations_of, U.upload_top_values):
        for line in _plan(fn(spark, sf0001)).splitlines():
            for spec in line.split("windowspecdefinition(")[1:]:
                first = spec.split(",")[0].strip()
                seen += 1
                assert not first.startswith("specifiedwindowframe"), line
                assert not first.endswith(("ASC NULLS FIRST", "DESC NULLS LAST", "ASC", "DESC")), line
    assert seen > 0


def test_wrapping_a_table_starts_no_job(spark, sf0001):
    from tablescope.operators.dataset import from_table
    from tablescope.sources.tables import read_table

    df = read_table(spark, sf0001, P.WINE).groupBy("color").count()
    assert _jobs(spark, "wrap", lambda: from_table(df, "colours")) == 0


def test_outcome_counts_read_only_the_outcome(spark, sf0001):
    from tablescope.operators.dataset import from_table
    from tablescope.operators.target import target_summary
    from tablescope.sources.tables import read_table

    plan = _plan(target_summary(from_table(read_table(spark, sf0001, P.SUBSCRIBERS), "s")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<>" in s or "ReadSchema: struct<Churn:string>" in s for s in scans)


def test_no_cross_join_of_rows_and_edges(spark, sf0001):
    """Also where Spark believes that no side is small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for fn in (P.quantile_bins_of, P.equal_width_bins_of, P.target_histogram_of, P.binned_target_mean_of):
            assert "CartesianProduct" not in _plan(fn(spark, sf0001)), fn
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_numbers_of_uploads_are_read_once(spark):
    """Charts and correlations share the written numbers of the records, and figures of missing cells read no cell."""
    from tablescope.operators import columns
    from tablescope.plans.uploads import typed_dataset
    from tablescope.sources.uploads import parse_uploads

    rows = [(1, n, text.encode()) for n, text in enumerate(["a,b,quality", "1,0.5,3", "2,,4", "x", "5,1.5,1"])]
    ds = typed_dataset(spark, parse_uploads(spark.createDataFrame(rows, "upload_id long, line_no long, raw binary")), written=True)[0]
    for df in (ds.vectors, ds.extras["centred"](True), ds.extras["centred"](False)):
        assert df.inputFiles() and all("/vectors-" in f for f in df.inputFiles())
    got = {r.ordinal: (r.n_rows, r.non_null, r.null_frac) for r in columns.column_fill(ds).collect()}
    assert got == {0: (4, 4, 0.0), 1: (4, 2, 0.5), 2: (4, 3, 0.25)}
    assert "frequencies" not in ds.extras


def test_figures_of_uploaded_columns_read_texts_once(spark):
    """A column's figures and the outcome chart come from its distinct texts, not from all cells or records."""
    from tablescope.operators import stats
    from tablescope.plans.uploads import target_charts, typed_dataset
    from tablescope.sources.uploads import parse_uploads

    records = [f"{i % 7},{i % 3}.50,{i % 12}" for i in range(120)] + ["1,0.5,NA"]
    rows = [(1, n, text.encode()) for n, text in enumerate(["a,b,quality", *records])]
    ds = typed_dataset(spark, parse_uploads(spark.createDataFrame(rows, "upload_id long, line_no long, raw binary")), written=True)[0]
    bars = [r.n for r in target_charts(ds).orderBy("bin").collect()]
    assert len(bars) == 20 and sum(bars) == 120 and max(bars) == 10
    assert {r.ordinal: (r.q1, r.median, r.m) for r in stats.tukey(ds).join(stats.quantiles(ds).select(*ds.keys, "median"), ds.keys).collect()} == {
        0: (1.0, 3.0, 121), 1: (0.5, 1.5, 121), 2: (2.75, 5.5, 120)}
    assert ds.extras["cell_texts"].count() == 7 + 4 + 12
    assert "cells" not in ds.__dict__ and "vectors" not in ds.__dict__
