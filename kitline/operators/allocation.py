"""First-in, first-out (FIFO) allocation of supply to demand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, when

from kitline.functions.numbers import ColumnOrName, coalesce_zero
from kitline.operators.frames import union_all
from kitline.operators.joins import skew_safe_join
from kitline.operators.running import with_running_aggregates


class Allocation:
    """Allocates supply to demand within each key, following ``supply_order`` and ``demand_order``.

    Each row maps to an interval of cumulative quantity, and the quantity allocated from a supply to a demand is
    the overlap of their intervals. This avoids both row-by-row simulation and a cross join of demands and
    supplies, so the work is linear and a single key can be spread across many tasks.

    ``demand`` and ``supply`` must each contain the key columns and a positive ``quantity``. Their other columns
    are passed through and must not share names.
    """

    def __init__(
        self,
        demand: DataFrame,
        supply: DataFrame,
        keys: Sequence[str],
        demand_order: Sequence[ColumnOrName],
        supply_order: Sequence[ColumnOrName],
    ) -> None:
        self._keys = list(keys)
        queues = union_all(
            [
                self._queue(demand, "demand", demand_order),
                self._queue(supply, "supply", supply_order),
            ]
        )
        with_start = with_running_aggregates(
            queues,
            [*keys, "side"],
            ["demand_turn", "supply_turn"],
            sums={"start": col("quantity")},
        )
        end = col("start") + col("quantity")
        self._stretches = with_start.drop("demand_turn", "supply_turn").withColumn(
            "end", end
        )

    def matches(self) -> DataFrame:
        """Return one row per matched demand-supply pair, with the keys, both sides' columns and ``allocated_qty``."""
        # Two intervals overlap if and only if one starts inside the other, so a sweep over the start points
        # that tracks the latest interval on each side finds every overlap exactly once.
        current = {
            side: when(col("side") == side, struct("end", side))
            for side in ("demand", "supply")
        }
        with_latest = with_running_aggregates(
            self._stretches.drop("quantity"),
            self._keys,
            ["start", "side"],
            lasts={"last_demand": current["demand"], "last_supply": current["supply"]},
        )
        paired = with_latest.select(
            *self._keys,
            "start",
            coalesce(current["demand"], "last_demand").alias("taker"),
            coalesce(current["supply"], "last_supply").alias("giver"),
        )
        return paired.where("taker.end > start AND giver.end > start").select(
            *self._keys,
            "taker.demand.*",
            "giver.supply.*",
            (least("taker.end", "giver.end") - col("start")).alias("allocated_qty"),
        )

    def coverage(self) -> DataFrame:
        """Return every demand row with ``short_qty``, the quantity not covered by supply."""
        supplies = self._stretches.where(col("side") == "supply")
        supply_totals = supplies.groupBy(self._keys).agg(
            F.sum("quantity").alias("supplied")
        )
        demands = skew_safe_join(
            self._stretches.where(col("side") == "demand"), supply_totals, self._keys
        )
        shortfall = greatest(col("end") - coalesce_zero("supplied"), lit(0))
        return demands.select(
            *self._keys,
            "demand.*",
            "quantity",
            least("quantity", shortfall).alias("short_qty"),
        )

    def _queue(
        self, df: DataFrame, side: str, order_by: Sequence[ColumnOrName]
    ) -> DataFrame:
        passthrough_cols = [
            name for name in df.columns if name not in (*self._keys, "quantity")
        ]
        return df.select(
            *self._keys,
            "quantity",
            lit(side).alias("side"),
            struct(*order_by).alias(f"{side}_turn"),
            struct(*passthrough_cols).alias(side),
        )
