"""Streaming jobs. Each starts and returns a query that resumes from its ``checkpoint``.

No job uses a watermark, because messages and actions can arrive days late and must not be dropped.
Instead, results are written to stored tables and updated when late data arrives. Small state is
kept in Spark's state store; state that grows with data volume is kept in stored tables, of which
each micro-batch reads only a subset. With ``available_now``, a query processes all available data
and then stops.
"""
