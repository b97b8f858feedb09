"""Jobs: read the inputs of a data folder, run the analyses and write result tables.

``uptake.plans.reports`` holds one job per report, each a function of
``(spark, data_dir)`` returning a DataFrame.  The other modules hold the
jobs that maintain tables across runs: the full batch run, dated
snapshots, incremental merges and week-partitioned counts.
"""
