"""Structured Streaming versions of the monitoring jobs.

Sources are file streams over the tables' landing folders; every query keeps
its progress and state in a checkpoint folder, so a restarted query resumes
after its last committed micro-batch without losing or repeating rows.
"""
