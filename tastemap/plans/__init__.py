"""End-to-end jobs that take paths and table names, write their output and return a ``Result``.

Steps run sequentially and the job stops at the first failure. Invalid input is written to a ``quarantine`` table in
the output directory, or fails the job in ``strict`` mode.
"""
