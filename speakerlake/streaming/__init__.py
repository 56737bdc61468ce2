"""Structured Streaming versions of the jobs.

Each function takes streaming DataFrames and an output folder, and returns the started query. The
folder also holds the query's checkpoint, so a restarted query resumes where it stopped. No
watermarks are used: files and scores can arrive months late and must never be dropped.
"""
