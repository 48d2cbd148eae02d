"""Entry points for all reports and jobs: each is called as ``function(spark, folder)`` and returns a DataFrame.

The input folder is either a store or a directory of plain ``<table>.parquet`` files, and is never modified. Jobs run
on a working copy, in the ``target`` store if given and otherwise in the shared folder, and return what they wrote.
"""

from datetime import date

# Default as-of date for results. It is fixed so that reruns are reproducible.
DEFAULT_AS_OF = date(2026, 5, 5)
