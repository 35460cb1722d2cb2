"""Physical plans: pushdown, pruning, broadcast, take-ordered, no Python in the
built-in jobs."""

from quarry.plans import departments, logs, people, staff, text


def plan_of(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan_of(staff.staff_high_earners(spark, sf001))
    assert "PushedFilters: [IsNotNull(sal), GreaterThan(sal,5000.0)]" in p
    assert "ReadSchema: struct<empno:bigint,ename:string,sal:double>" in p


def test_watchlist_filter_pushed(spark, sf001):
    p = plan_of(staff.job_watchlist_counts(spark, sf001))
    assert "In(job, [" in p


def test_department_table_is_broadcast(spark, sf001):
    p = plan_of(departments.staff_department_enrich(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_top_k_without_full_sort(spark, sf001):
    p = plan_of(people.people_shortest_names(spark, sf001))
    assert "TakeOrderedAndProject" in p


def test_word_count_stays_in_the_jvm(spark, sf001):
    p = plan_of(text.text_word_count(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p
    assert "HashAggregate" in p and "partial_count" in p


def test_log_parsing_stays_in_the_jvm(spark, sf001):
    for df in (logs.log_status_by_service(spark, sf001), logs.log_latency_cast(spark, sf001)):
        p = plan_of(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_left_join_keeps_staff_unshuffled(spark, sf001):
    p = plan_of(departments.department_staff_left(spark, sf001))
    assert "BroadcastHashJoin" in p and "RightOuter" in p
