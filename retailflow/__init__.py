"""retailflow: retail event analytics on Apache Spark.

The library turns landed message topics of a retail shop (orders, stock
movements, feedback, votes, payments, premium users, promotions) into
analytical tables.  Every job is a plain ``DataFrame -> DataFrame``
function built from Spark SQL operators, so one definition runs as a
batch replay over landed tables and, where it matters, as a Structured
Streaming query over arriving files.

Package layout:

* ``sources``   - reading landed topics (batch and stream) and writing outputs
* ``functions`` - column expressions: card masking, sentiment tokens, JSON, time
* ``operators`` - reusable relational building blocks (latest per key,
  retracting tallies, running aggregates, interval and as-of joins, windows)
* ``plans``     - the batch jobs, one module per business area
* ``streaming`` - the continuous forms of the jobs

Run a job from the command line with ``python -m retailflow <module>.<job>``.
"""

__version__ = "0.1.0"
