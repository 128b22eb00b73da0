"""Batch jobs, one module per business area.

Each module has two layers:

* transformation functions taking topic DataFrames and returning results,
  for use inside other jobs or over any source;
* query functions named after the job, taking ``(spark, root)`` where
  ``root`` holds the landed topic tables; they read, transform and return
  the result DataFrame without collecting it.
"""
