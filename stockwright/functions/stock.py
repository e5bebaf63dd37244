"""Standard inventory formulas: safety stock, reorder point and economic order quantity."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.columns import round_to_tenth, round_float_noise

# Safety factor (z-score) for each supported service level, and the fallback for any other level.
SAFETY_FACTORS = {0.90: 1.28, 0.95: 1.65, 0.97: 1.88, 0.99: 2.33}
FALLBACK_SAFETY_FACTOR = 1.65

DAYS_PER_YEAR = 365

Parameter = Column | float


@dataclass(frozen=True)
class StockPolicy:
    """Inventory policy parameters. Each is a scalar, or a column if it varies by row.

    ``order_cost`` is per order placed and ``holding_cost_per_unit`` is per year.
    """

    lead_time_days: Column | int = 7
    service_level: Parameter = 0.95
    order_cost: Parameter = 50.0
    holding_cost_per_unit: Parameter = 2.0

    def is_invalid(self) -> Column:
        return (F.lit(self.lead_time_days) < 0) | (F.lit(self.order_cost) < 0)


DEFAULT_POLICY = StockPolicy()


def service_level_z(service_level: Parameter) -> Column:
    """Return the z-score: the number of standard deviations of demand that safety stock covers."""
    cases = [
        F.when(F.lit(service_level) == level, z) for level, z in SAFETY_FACTORS.items()
    ]
    return F.coalesce(*cases, F.lit(FALLBACK_SAFETY_FACTOR))


def safety_stock(demand_std: Column, policy: StockPolicy) -> Column:
    """Return the units needed to cover demand variability during the lead time."""
    z = service_level_z(policy.service_level)
    return round_to_tenth(
        round_float_noise(z * demand_std * F.sqrt(F.lit(policy.lead_time_days)))
    )


def reorder_point(
    mean_demand: Column, demand_std: Column, policy: StockPolicy
) -> Column:
    """Return the stock level that triggers an order: lead-time demand plus rounded safety stock."""
    return round_to_tenth(
        mean_demand * policy.lead_time_days + safety_stock(demand_std, policy)
    )


def annual_demand(mean_demand: Column) -> Column:
    return DAYS_PER_YEAR * mean_demand


def economic_order_quantity(mean_demand: Column, policy: StockPolicy) -> Column:
    """Return the order size that minimizes annual cost; null if demand < 0 or holding cost <= 0."""
    holding_cost = F.lit(policy.holding_cost_per_unit)
    eoq_squared = F.try_divide(
        2 * annual_demand(mean_demand) * policy.order_cost, holding_cost
    )
    return F.when(
        (holding_cost > 0) & (mean_demand >= 0), round_to_tenth(F.sqrt(eoq_squared))
    )
