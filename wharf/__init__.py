"""Warehouse analytics on Spark.

Plain functions from DataFrames to DataFrames for the data work around an
analytics warehouse: sales reporting over a food-truck star schema, account
hygiene audits, workload and cost reports over usage histories, column masking
and row filtering by role, role-graph expansion, table loading, sharing and
replication.

Layout:

* ``wharf.functions``  -- Column-level helpers (clock cutoffs, money, masks).
* ``wharf.sources``    -- reading tables, parsing staged HR files.
* ``wharf.operators``  -- the reports and jobs, each a function of DataFrames.
* ``wharf.streaming``  -- Structured Streaming jobs that keep results current.
* ``wharf.plans``      -- ready-to-run jobs of ``(spark, data_dir)`` that read the
  tables of one data folder and call the operators with their default parameters.
"""

__version__ = "0.1.0"
