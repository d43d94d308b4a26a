"""officeflow: Spark jobs for an employee register, currency conversion and drawing snapshots.

The package is organised by role:

* ``sources``   - declared table schemas, readers, writers and the work folder.
* ``functions`` - column expressions shared by the jobs (text stripping, pattern
  search, amount parsing and exact money formatting) and distributed ordering helpers.
* ``operators`` - DataFrame-to-DataFrame operators per domain.
* ``plans``     - whole jobs that read the tables, run operators and write results.
* ``streaming`` - Structured Streaming versions of the conversion, history,
  rate, intake and autosave jobs.
"""

__all__ = ["config"]
