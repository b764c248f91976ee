"""Physical plans: pruning and pushdown reach the scan, native jobs stay free of Python workers,
and results do not depend on the number of partitions."""

from sparkworks.plans import retail, weblog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(retail.daily_sales_totals(spark, sf001))
    assert "ReadSchema: struct<transaction_id:string,amount:double,ts:timestamp,ingested_at:timestamp>" in plan


def test_native_jobs_have_no_python_nodes(spark, sf001):
    for job in (retail.purchase_summary, retail.revenue_by_category_month, weblog.status_by_hour):
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_filters_are_pushed_to_the_scan(spark, sf001):
    df = spark.read.parquet(f"{sf001}/transactions.parquet").where("quantity > 0").select("transaction_id")
    assert "PushedFilters: [IsNotNull(quantity), GreaterThan(quantity,0)]" in _plan(df)


def test_results_do_not_depend_on_partitions(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = retail.shopper_lifetime_value(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = retail.shopper_lifetime_value(spark, sf001).collect()
    assert sorted(a) == sorted(b)


def test_global_top_n_is_pre_limited_before_the_single_task(spark, sf001):
    df = retail.top_products_by_revenue(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_current_versions_are_pre_limited_per_map_task(spark, sf001):
    plan = _plan(retail.purchase_summary(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dimension_join_is_broadcast_by_size(spark, sf001):
    df = retail.revenue_by_category_month(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)
