"""DuckDB statements of what some queries return, kept beside the jobs as ``.sql`` files.

Each file is named after the query it states; the tables are views under their own
names. Tests run the statement and compare it with the Spark job's result. Those in
``sql/tracker`` go on from ``tracker_log.sql``, which states the events, members, counters
and statuses of the message log.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
