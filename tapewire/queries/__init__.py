"""Built-in queries: functions that take `(spark, data_dir)` and read a directory of exported tables.

Queries that exercise a job run it in a new scratch warehouse and return the rows it wrote. Each
module has a companion `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
