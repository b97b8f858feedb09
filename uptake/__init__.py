"""uptake: feature-adoption analytics on Apache Spark.

From a log of product events (who used which feature, when) and a table of
accounts, the library derives first-use summaries, daily and weekly usage
series, adoption tiers (first_use -> occasional -> regular -> power_user),
conversion funnels, tier histories and churn signals.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark SQL built-ins, so Catalyst plans it and the work is distributed over
the cluster.  Sub-packages:

* ``uptake.sources``   - reading and validating the raw and warehouse inputs
* ``uptake.functions`` - column expressions (dates, tiers, rates)
* ``uptake.operators`` - the analyses, as lazy DataFrame transformations
* ``uptake.plans``     - jobs that read inputs and write result tables
* ``uptake.streaming`` - Structured Streaming versions of the live views
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
