"""Pipeline jobs that read input data, apply operators and update warehouse tables.

Jobs log to the ``civitally`` logger. Reports with one row per file or fetch are stored in the
``ops`` layer and returned as DataFrames. Scheduling is left to the caller.
"""
