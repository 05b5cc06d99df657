"""Sample weights that correct for class imbalance."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ClassSizes:
    """Row counts per class for a low-cardinality label ``column``."""

    column: str
    rows: dict[int, int]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "ClassSizes":
        """Count the rows of each class present in ``df``."""
        return cls(column, dict(sorted(df.groupBy(column).count().collect())))

    @property
    def total(self) -> int:
        """Total row count across all classes."""
        return sum(self.rows.values())

    def _by_size(self, value_fn: Callable[[int], float]) -> Column:
        label_col = F.col(self.column)
        cases = [
            F.when(label_col == label, value_fn(size))
            for label, size in self.rows.items()
        ]
        return F.coalesce(*cases, F.lit(None).cast("double"))

    def share(self) -> Column:
        """Return the relative frequency of each row's class."""
        return self._by_size(lambda size: size / self.total)

    def balanced_weight(self) -> Column:
        """Return weights that sum to the row count and give every class the same total weight."""
        return self._by_size(lambda size: self.total / (len(self.rows) * size))

    def ratio_weight(self) -> Column:
        """Return weights that scale each class to the size of class 0, which has weight 1."""
        return self._by_size(lambda size: self.rows.get(0, 0) / size)
