"""Window functions that can be evaluated slice by slice, for use with `GroupWindows.scan`.

Each scan defines how to evaluate it over a regular window (`within`), and how to get the same result when a group is
split into consecutive slices: `summary` computes a partial aggregate per slice, `carry` derives each slice's carry-in
from the other slices' partial aggregates, and `stitch` merges that carry-in with the slice's local result.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tierhouse.functions.columns import Expr, column


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Scan(ABC):
    def __init__(self, value: Expr):
        self.value = column(value)

    @abstractmethod
    def within(self, value: Column, window: WindowSpec) -> Column:
        """Evaluate the function on `value` over an ordered window."""

    def term(self, window: WindowSpec) -> Column:
        """Return each row's input to its slice's partial aggregate."""
        return self.value

    @abstractmethod
    def summary(self, term: Column, position: Column) -> Column:
        """Compute the partial aggregate for one slice, whose rows are ordered by `position`."""

    def carry(self, partial_agg: Column, summary_window: WindowSpec) -> Column:
        """Compute a slice's carry-in from the other slices, using a window over their partial aggregates."""
        return self.within(partial_agg, summary_window)

    @abstractmethod
    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        """Compute the group-wide result from `carry_in` and a window over a single slice."""


class RunningSum(Scan):
    """Cumulative sum of non-null values through the current row; null until the first non-null value."""

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, term: Column, position: Column) -> Column:
        return F.sum(term)

    def carry(self, partial_agg: Column, summary_window: WindowSpec) -> Column:
        return F.sum(partial_agg).over(_preceding_rows_window(summary_window))

    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        local_sum = self.within(self.value, window)
        return F.coalesce(local_sum + F.coalesce(carry_in, F.lit(0)), carry_in)


class RowNumber(RunningSum):
    """1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(F.lit(1))


class PrecedingMax(Scan):
    """Maximum value over the preceding rows."""

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(_preceding_rows_window(window))

    def summary(self, term: Column, position: Column) -> Column:
        return F.max(term)

    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        return F.greatest(self.within(self.value, window), carry_in)


class PrecedingLastValue(Scan):
    """Last non-null value in the preceding rows."""

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(_preceding_rows_window(window))

    def summary(self, term: Column, position: Column) -> Column:
        return F.max_by(term, F.when(term.isNotNull(), position))

    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        return F.coalesce(self.within(self.value, window), carry_in)


class Lag(Scan):
    """Value from the previous row."""

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.lag(value).over(window)

    def summary(self, term: Column, position: Column) -> Column:
        return F.max_by(term, position)

    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        has_adjacent_row = self.within(F.lit(True), window)
        return F.when(has_adjacent_row, self.within(self.value, window)).otherwise(
            carry_in
        )


class Lead(Lag):
    """Value from the next row."""

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.lead(value).over(window)

    def summary(self, term: Column, position: Column) -> Column:
        return F.min_by(term, position)


class RollingMean(Scan):
    """Mean of the non-null values in the current row and the preceding `size - 1` rows."""

    def __init__(self, value: Expr, size: int):
        super().__init__(column(value).cast("double"))
        self.size = size

    def within(self, value: Column, window: WindowSpec) -> Column:
        return F.avg(value).over(window.rowsBetween(1 - self.size, Window.currentRow))

    def term(self, window: WindowSpec) -> Column:
        """Return the values in the current row's window frame that fall within its slice, latest first."""
        return F.slice(
            F.array(*self._going_back(window)), 1, F.row_number().over(window)
        )

    def summary(self, term: Column, position: Column) -> Column:
        return F.max_by(term, position)

    def carry(self, partial_agg: Column, summary_window: WindowSpec) -> Column:
        return F.flatten(
            F.reverse(
                F.collect_list(partial_agg).over(
                    summary_window.rowsBetween(-self.size, -1)
                )
            )
        )

    def stitch(self, carry_in: Column, window: WindowSpec) -> Column:
        local_row_number = F.row_number().over(window)
        frame_values = [
            F.when(local_row_number > offset, value).otherwise(
                F.get(carry_in, offset - local_row_number)
            )
            for offset, value in enumerate(self._going_back(window))
        ]
        non_null_count = sum(value.isNotNull().cast("int") for value in frame_values)
        # Sum oldest first, as Spark does, so the floating-point result is identical regardless of slicing.
        return F.try_divide(
            sum(F.coalesce(value, F.lit(0)) for value in reversed(frame_values)),
            non_null_count,
        )

    def _going_back(self, window: WindowSpec) -> list[Column]:
        return [
            self.value,
            *(F.lag(self.value, offset).over(window) for offset in range(1, self.size)),
        ]
