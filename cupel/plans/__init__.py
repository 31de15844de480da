"""The jobs, grouped by purpose.

A job is a function of a session and a data folder that returns its result as a DataFrame; further
settings are keyword arguments. Beside it stands a function that does the same work on DataFrames.
A `.sql` file of the job's name states the result in DuckDB's SQL, and the tests compare the two.
"""
