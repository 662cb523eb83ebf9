"""Read operator metrics from an executed physical plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def collect_operator_metrics(df: DataFrame, operator: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each operator whose name ends with `operator`."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    metrics = (
        node.metrics().get(metric)
        for node in nodes
        if node.nodeName().endswith(operator)
    )
    return [counter.get().value() for counter in metrics if counter.isDefined()]


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))
