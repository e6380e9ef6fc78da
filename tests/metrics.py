"""What the steps of a plan did when it ran."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class PlanNode(NamedTuple):
    name: str
    metrics: dict[str, int]
    above: tuple[str, ...]


def collect_plan_nodes(df: DataFrame, name: str) -> list[PlanNode]:
    """Run a plan, and return its steps whose name starts like this, with the names of the steps `above` each."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan(), name, ()))


def sum_metric(steps: list[PlanNode], metric: str) -> int:
    return sum(step.metrics[metric] for step in steps)


def _walk_plan(node, wanted: str, above: tuple[str, ...]) -> Iterator[PlanNode]:
    name = node.nodeName()
    if name.startswith(wanted):
        yield PlanNode(
            name,
            {
                entry._1(): entry._2().value()
                for entry in _iter_jvm_collection(node.metrics())
            },
            above,
        )
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    else:
        children = (
            [node.plan()]
            if name.endswith("QueryStage")
            else _iter_jvm_collection(node.children())
        )
    for child in children:
        yield from _walk_plan(child, wanted, (*above, name))


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
