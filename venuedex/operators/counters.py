"""Row count metrics collected during an existing Spark action, without an extra pass over the data."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

_IS_FIRST_ROW_IN_PARTITION = (
    "monotonically_increasing_id() = shiftleft(bigint(spark_partition_id()), 33)"
)

_log = logging.getLogger(__name__)


class RowCounter:
    """Count the rows matching each named condition by observing an action on ``rows``.

    Spark sums the metrics from all tasks, including those rerun after an executor is lost. To detect double
    counting, each task also reports its partition ID, and a duplicate ID triggers a recount.
    """

    def __init__(self, rows: DataFrame, /, **conditions: str) -> None:
        self._counted = rows
        self._counts = [
            f"count_if({condition}) AS {name}" for name, condition in conditions.items()
        ]
        self._observation = Observation()
        metrics = [*self._counts, "count(_task) - size(collect_set(_task)) AS _reruns"]
        tagged_rows = rows.selectExpr(
            "*",
            f"IF({_IS_FIRST_ROW_IN_PARTITION}, spark_partition_id(), NULL) AS _task",
        )
        self.rows = tagged_rows.observe(self._observation, *map(F.expr, metrics)).drop(
            "_task"
        )

    def totals(self, result: DataFrame) -> dict[str, int]:
        """Return the counts, given the materialized ``result`` of the first action.

        An empty result requires a recount because Spark drops its metrics.
        """
        if result.isEmpty():
            return self.recount()
        counts = dict(self._observation.get)
        if counts.pop("_reruns"):
            _log.info("Some tasks ran twice, so the rows are counted again")
            return self.recount()
        return counts

    def recount(self) -> dict[str, int]:
        """Compute the counts in a separate pass over the data."""
        return self._counted.selectExpr(*self._counts).first().asDict()
