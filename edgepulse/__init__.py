"""edgepulse: CDN access-log analytics on Spark.

Main entry points:

* ``edgepulse.plans.daily.run_daily_job`` with ``DailyJobConfig``: raw or typed
  logs to the published region-day table plus one run record;
* ``edgepulse.plans.queries``: named reports over a folder of tables, each
  ``(spark, tables_dir) -> DataFrame``; ``edgepulse.plans.views`` exposes them
  to Spark SQL;
* ``edgepulse.streaming.pipelines``: the same rollups as Structured Streaming
  jobs;
* ``edgepulse.operators`` and ``edgepulse.functions``: the DataFrame operators
  and column expressions the jobs are built from.
"""

__version__ = "0.1.0"
