"""Predefined queries. Each takes a session and a folder of input tables and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir``; call the underlying job to
choose the location. Each query that can be expressed in SQL has a matching ``*_SQL`` reference
statement in DuckDB's dialect. These are written for clarity rather than scale, share no logic with
the library, and provide the expected results for the tests.
"""
