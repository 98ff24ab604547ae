"""repopulse: Spark jobs for a repository-activity feed.

The library turns raw search responses, topic messages and sensor readings into
ranked repository boards, archived snapshots, windowed activity counts and
temperature averages.  Everything is expressed with DataFrame operations so that
Catalyst plans the work and the same code runs on a laptop or a cluster.

Sub-packages:

* ``functions``  column builders (JSON checks, typed field access, time text)
* ``sources``    readers and writers (tables, topics, CSV archive, JDBC)
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      batch jobs that compose operators over the stored tables
* ``streaming``  Structured Streaming jobs over topics and tables
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
