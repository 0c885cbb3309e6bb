"""The batch jobs. Each takes a session and a source and returns a DataFrame.

A `.sql` file beside a job states the same result in plain DuckDB SQL, for readers and for tests.
"""
