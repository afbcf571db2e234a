"""roadwatch: highway position-report analytics on Apache Spark.

Vehicles send a position report every 30 seconds (time, vehicle, speed, highway,
lane, direction, segment, position).  The package turns those reports into the
enforcement reports a highway operator needs (speed fines, average-speed fines in
the control zone, stopped-vehicle accidents) plus traffic statistics and feed
quality checks.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own relational operators, so the same code runs over a table, a
folder of raw feed files, or a Structured Streaming source.

Layout:

* ``roadwatch.sources``   - reading typed tables and raw text feeds
* ``roadwatch.functions`` - column expressions shared by operators
* ``roadwatch.operators`` - the report and statistics operators
* ``roadwatch.sinks``     - CSV and partitioned-table writers
* ``roadwatch.plans``     - whole jobs and the named queries over a data folder
* ``roadwatch.streaming`` - the same reports as Structured Streaming queries
"""

__version__ = "0.1.0"
