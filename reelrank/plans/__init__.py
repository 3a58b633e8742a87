"""Ready-to-run jobs that read from a data directory.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take
``store_dir``: set it to keep the tables or resume after a failure, or omit it to use a new
temporary directory. Each module's ``*_sql`` counterpart defines equivalent DuckDB SQL queries.
"""
