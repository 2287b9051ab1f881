"""Predefined plans, each of which runs one job end to end on a dataset and returns the result.

A plan is a public function ``(spark, data_dir) -> DataFrame`` in one of this package's modules. It
only wires the dataset's tables to the library; any job output goes to a new directory in the shared
scratch space. Where the result can be expressed in SQL, an equivalent DuckDB query named
``<PLAN>_SQL`` is defined next to the plan, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hitloom.plans import agents, clients, ingesting, prices, producing, topics, traffic

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (producing, ingesting, agents, traffic, clients, prices, topics)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(plan: Plan) -> str | None:
    """Return the DuckDB query equivalent to ``plan``, or None if there is none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
