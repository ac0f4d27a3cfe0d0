"""Ordered window operations that stay parallel under key skew.

A plain ``Window.partitionBy(key)`` sorts all rows of a key in one task. :class:`SplitWindow` range-partitions
each hot key into segments and evaluates the window per segment. Each segment is given the context rows it
needs from other segments: their trailing rows for ``lag``, or one row of subtotals for sums. Split points
are sampled and only affect how the work is distributed, never the result.
Without hot keys, the plan is the same as for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitchlake.operators.partitioning import get_hot_key_threshold
from pitchlake.sources.scratch import materialize, materialize_with_metrics

_MAX_SEGMENTS = 16_384
_SAMPLES_PER_SEGMENT = 16

_SEGMENT = "_segment"
_OWN = "_is_own_row"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a key.

    Create one with :meth:`fit` or :meth:`fit_stored`. ``cuts`` holds the split points as JSON, in ascending
    order, and ``split_values`` holds the values of the first key column that occur in them.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    split_values: tuple = ()

    @classmethod
    def fit(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SplitWindow:
        """Choose split points so that no segment is much larger than a typical shuffle partition.

        ``rows`` is counted and then sampled, so pass a DataFrame that is cheap to compute and has the key
        and order columns. It need not be the DataFrame that the window is later applied to.
        """
        return cls._from_sample(rows, tuple(keys), tuple(order), rows.count())

    @classmethod
    def fit_stored(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[DataFrame, SplitWindow]:
        """Like :meth:`fit`, for expensive inputs. Return a materialized copy of ``rows`` and its window."""
        materialized, metrics = materialize_with_metrics(
            rows, F.expr("count(*) AS total")
        )
        return materialized, cls._from_sample(
            materialized, tuple(keys), tuple(order), metrics["total"]
        )

    @classmethod
    def _from_sample(
        cls,
        rows: DataFrame,
        keys: tuple[str, ...],
        order: tuple[str, ...],
        num_rows: int,
    ) -> SplitWindow:
        conf = rows.sparkSession.conf
        num_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        num_segments = min(
            2 * int(num_partitions or conf.get("spark.sql.shuffle.partitions")),
            _MAX_SEGMENTS,
        )
        rows_per_segment = max(
            num_rows / num_segments, get_hot_key_threshold(rows.sparkSession)
        )
        if num_rows <= rows_per_segment:
            return cls(keys, order)

        # Sample about ``stride`` rows per segment, regardless of table size.
        stride = min(_SAMPLES_PER_SEGMENT, int(rows_per_segment))
        sample = (
            rows.select(*keys, *order)
            .sample(stride / rows_per_segment, seed=0)
            .orderBy(*keys, *order)
            .limit(2 * stride * num_segments)
            .select(F.to_json(F.struct(*keys, *order)), *keys)
            .collect()
        )
        samples_by_key = (
            list(group) for _, group in groupby(sample, key=lambda row: row[1:])
        )
        split_points = [
            row for group in samples_by_key for row in group[stride::stride]
        ]
        return cls(
            keys,
            order,
            tuple(row[0] for row in split_points),
            tuple({row[1] for row in split_points}),
        )

    def look_back(
        self,
        rows: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add the window expressions from ``build_columns(window)``, which may read up to ``max_lag`` prior rows."""
        if not self.cuts:
            return rows.withColumns(
                dict(build_columns(Window.partitionBy(*self.keys).orderBy(*self.order)))
            )

        rows = self._segmented(rows)
        segment_window = Window.partitionBy(*self.keys, _SEGMENT)
        trailing_rows = (
            self._of_split_keys(rows)
            .withColumn(
                "_from_end",
                F.row_number().over(segment_window.orderBy(*map(F.desc, self.order))),
            )
            .filter(F.col("_from_end") <= max_lag)
            .drop("_from_end")
        )
        lookahead_window = (
            Window.partitionBy(*self.keys).orderBy(*self.order).rowsBetween(1, max_lag)
        )
        target_segments = F.array_remove(
            F.collect_set(_SEGMENT).over(lookahead_window), F.col(_SEGMENT)
        )
        context_rows = trailing_rows.withColumn(_SEGMENT, target_segments).withColumn(
            _SEGMENT, F.explode(_SEGMENT)
        )
        return _apply_window_columns(
            rows, context_rows, build_columns(segment_window.orderBy(*self.order))
        )

    def totals(
        self,
        rows: DataFrame,
        *,
        before: Mapping[str, Column] | None = None,
        through: Mapping[str, Column] | None = None,
        overall: Mapping[str, Column] | None = None,
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add exclusive (``before``) or inclusive (``through``) running sums, or per-key totals (``overall``).

        Each mapping goes from an output column name to the expression to sum. An empty frame sums to null.
        The ``within`` columns are additional partition keys, so sums reset for each of their values.
        """
        sum_specs = ((before or {}, -1), (through or {}, 0), (overall or {}, _LAST))
        frame_ends = {name: end for sums, end in sum_specs for name in sums}
        rows = rows.withColumns(
            {name: value for sums, _ in sum_specs for name, value in sums.items()}
        )
        group_cols = (*self.keys, *within)

        def build_sums(window: WindowSpec) -> dict[str, Column]:
            return {
                n: F.sum(n).over(window.rowsBetween(_FIRST, end))
                for n, end in frame_ends.items()
            }

        if not self.cuts:
            return rows.withColumns(
                build_sums(Window.partitionBy(*group_cols).orderBy(*self.order))
            )

        rows = self._segmented(rows)
        subtotal_window = Window.partitionBy(*group_cols).orderBy(_SEGMENT)

        def sum_other_segments(name: str) -> Column:
            preceding = F.sum(name).over(subtotal_window.rowsBetween(_FIRST, -1))
            if frame_ends[name] != _LAST:
                return preceding
            following = F.sum(name).over(
                subtotal_window.orderBy(F.desc(_SEGMENT)).rowsBetween(_FIRST, -1)
            )
            return F.coalesce(preceding + following, preceding, following)

        offsets = (
            self._of_split_keys(rows)
            .groupBy(*group_cols, _SEGMENT)
            .agg(*(F.sum(name).alias(name) for name in frame_ends))
            .withColumns({name: sum_other_segments(name) for name in frame_ends})
        )
        return _apply_window_columns(
            rows,
            offsets,
            build_sums(
                Window.partitionBy(*group_cols, _SEGMENT).orderBy(_OWN, *self.order)
            ),
        )

    def numbered(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based bigint row number within each key."""
        return self.totals(rows, through={output_col: F.lit(1)})

    def shared(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive ``rows`` if any key is split, since the window then reads them twice."""
        return materialize(rows) if self.cuts else rows

    def _segmented(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment index: the number of split points at or below it, found by binary search."""
        sort_key = F.struct(*self.keys, *self.order)
        sort_key_schema = rows.select(*self.keys, *self.order).schema
        split_points = F.from_json(
            F.lit(f"[{','.join(self.cuts)}]"), ArrayType(sort_key_schema)
        )
        segment_index = F.col(_SEGMENT)
        rows = rows.withColumn(_SEGMENT, F.lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            step = 1 << bit
            should_advance = F.get(split_points, segment_index + (step - 1)) <= sort_key
            rows = rows.withColumn(
                _SEGMENT, segment_index + F.when(should_advance, step).otherwise(0)
            )
        return rows

    def _of_split_keys(self, rows: DataFrame) -> DataFrame:
        """Filter to keys that may be split, using only the first key column to allow predicate pushdown."""
        first_key = F.col(self.keys[0])
        is_split = first_key.isin(*self.split_values)
        return rows.filter(
            is_split | first_key.isNull() if None in self.split_values else is_split
        )


def _apply_window_columns(
    rows: DataFrame, context_rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    combined = rows.withColumn(_OWN, F.lit(True)).unionByName(
        context_rows.withColumn(_OWN, F.lit(False)), allowMissingColumns=True
    )
    return combined.withColumns(dict(columns)).filter(_OWN).drop(_OWN, _SEGMENT)
