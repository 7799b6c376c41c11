"""martforge: warehouse loads, data-quality checks and analytical marts on Spark.

The package turns raw operational data (an order store, a shipping log, a
sales export, a delivery API feed, a group log with dialogs, a geo event lake
and a campaign topic) into warehouse layers and marts.  Every transformation is
a function of DataFrames that Catalyst plans; jobs in :mod:`martforge.plans`
read inputs from a folder, run the transforms, check the result and write it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
