"""Incremental jobs on Structured Streaming.

Each job reads a table's files as they land, keeps its progress in a
checkpoint under the output root, and can be stopped and restarted at any
point without losing or double counting rows:

* :mod:`tillroll.streaming.runs_clean`     cleaned runner records (file sink)
* :mod:`tillroll.streaming.hourly_revenue` hourly retail totals with late lines
* :mod:`tillroll.streaming.current_plan`   each customer's current plan (upsert)
"""
