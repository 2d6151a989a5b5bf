"""Delivery time-lag risk analytics on Spark.

The library reads snapshot tables of marketplace fulfillment and logistics data,
measures how many calendar days each package took from a journey stage to its
final outcome, and reports where delivery failures concentrate by market, month
and day bucket.  Everything is expressed as DataFrame transformations so that
Catalyst can prune columns, push filters into the Parquet scan and choose the
physical plan.
"""

from lagwatch.config import Scope

__all__ = ["Scope"]
__version__ = "0.1.0"
