"""Batch jobs that read a folder of landed tables and return a DataFrame.

Beside the jobs, each module keeps DuckDB SQL constants that state what
several of its jobs return over the same tables; the tests compare the jobs
with them.
"""
