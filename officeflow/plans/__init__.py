"""Whole jobs and the ``(spark, folder)`` entry points that run them over the input tables.

Each entry point reads the tables it needs from the given folder with their
declared schemas and returns a lazy DataFrame; jobs that write do so into a
fresh run folder under the session's checkpoint folder and return what they
wrote, read back.
"""
