"""slotwise: warehouse demand and space planning as Spark DataFrame operators.

From carton pick lines, item attributes and replenishment forecasts the
package summarises picking activity, builds an item master, finds the items
that make up a chosen share of demand (the Pareto head), works out the
storage space they need and groups them into demand/space segments with
k-means.  Every operator is a function from DataFrames to a DataFrame, so
Catalyst plans the whole chain and only small statistics (centres, split
offsets, feature moments) ever reach the driver.
"""

from slotwise.params import MasterScope, PickScope

__all__ = ["MasterScope", "PickScope"]
