"""Inspect the query plans executed in a test block, using the session's SQL status store."""

import re
from contextlib import contextmanager


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    plans = []
    baseline_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= baseline_id:
            break
        plans.append(execution.physicalPlanDescription())


def get_shuffle_columns(plans):
    """Return the input column names of every distinct shuffle in each plan."""
    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*?), \[plan_id"
    )
    return [
        re.findall(r"(\w+)#\d+", columns)
        for plan in plans
        for columns, _ in set(re.findall(exchange_pattern, plan))
    ]
