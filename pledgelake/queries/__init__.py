"""Ready-to-run jobs and reports over a directory of input tables.

Every public function takes a SparkSession and that directory and returns a DataFrame. Functions that write tables also
take ``warehouse_dir``; if it is omitted, they use a temporary warehouse for the lifetime of the application.

Each module has a companion ``<module>_sql`` with reference DuckDB SQL for the queries that can be expressed in SQL.
The reference SQL favours readability over scalability, and the tests validate the query results against it.
"""
