"""Query plans: each public function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the landed input tables as
``<name>.parquet``. Jobs that write lake tables live in :mod:`tidewater.plans.lake`.
"""
