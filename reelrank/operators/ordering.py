"""Running sums, lag and lead over ordered groups of any size.

A window function sends an entire group to one task, so oversized groups are range-partitioned
instead. The window is evaluated within each range, and the results are corrected across range
boundaries using one summary row per range.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from reelrank.functions.frames import (
    aggregate,
    repartition_by_range,
    repartition_by_key,
    union_all,
)
from reelrank.functions.skew import Skew
from reelrank.sources.folders import materialize


@dataclass(frozen=True)
class Scan:
    """Window columns to compute over rows sorted by ``order``, ascending.

    Each mapping goes from an output column name to a SQL expression that must never be null.

    Attributes:
        order: The columns to sort by.
        sums: Running sums, including the current row.
        previous: Values from the previous row (``lag``), or null in the first row.
        following: Values from the next row (``lead``), or null in the last row.
    """

    order: Sequence[str]
    sums: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def per_group(self, df: DataFrame, skew: Skew) -> DataFrame:
        """Compute the window columns partitioned by ``skew.keys``, which must not be null."""
        keys, size = skew.keys, skew.size
        if not skew.crowded:
            return self._in_windows(skew.gather(df), keys)
        regular_rows, hot_rows = skew.separate(df)
        regular_rows = repartition_by_key(regular_rows, *keys, size=size)
        return union_all(
            self._in_windows(regular_rows, keys), self._in_ranges(hot_rows, keys, size)
        )

    def overall(self, df: DataFrame) -> DataFrame:
        """Compute the window columns over all rows as a single group."""
        return self._in_ranges(df, [])

    def _in_windows(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        partition_by = f"PARTITION BY {', '.join(keys)} " if keys else ""
        window = f"{partition_by}ORDER BY {', '.join(self.order)}"
        running_window = f"{window} ROWS UNBOUNDED PRECEDING"
        return df.selectExpr(
            "*",
            *(
                f"sum({expr}) OVER ({running_window}) AS {name}"
                for name, expr in self.sums.items()
            ),
            *(
                f"lag({expr}) OVER ({window}) AS {name}"
                for name, expr in self.previous.items()
            ),
            *(
                f"lead({expr}) OVER ({window}) AS {name}"
                for name, expr in self.following.items()
            ),
        )

    def _in_ranges(
        self, df: DataFrame, keys: Sequence[str], size: int = 0
    ) -> DataFrame:
        # Range boundaries can differ between query plans, so materialize to keep them stable.
        ranges = repartition_by_range(df, *keys, *self.order, size=size)
        ranges = materialize(
            ranges.selectExpr("*", "spark_partition_id() AS range_no"), "ranges"
        )

        range_keys = [*keys, "range_no"]
        sort_key = f"struct({', '.join(self.order)})"
        agg_exprs = {name: f"sum({expr})" for name, expr in self.sums.items()}
        agg_exprs |= {
            name: f"max_by({expr}, {sort_key})" for name, expr in self.previous.items()
        }
        agg_exprs |= {
            name: f"min_by({expr}, {sort_key})" for name, expr in self.following.items()
        }
        summaries = aggregate(
            ranges,
            range_keys,
            **{f"own_{name}": expr for name, expr in agg_exprs.items()},
        )
        column_specs = (self.sums, self.previous, self.following)
        summary_scan = Scan(
            ["range_no"],
            *({f"all_{n}": f"own_{n}" for n in spec} for spec in column_specs),
        )

        joined = self._in_windows(ranges, range_keys).join(
            summary_scan._in_windows(summaries, keys), range_keys
        )
        return joined.selectExpr(
            *df.columns,
            *(f"{name} + all_{name} - own_{name} AS {name}" for name in self.sums),
            *(
                f"coalesce({name}, all_{name}) AS {name}"
                for name in agg_exprs
                if name not in self.sums
            ),
        )
