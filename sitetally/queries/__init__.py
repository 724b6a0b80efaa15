"""Ready-made reports and jobs. Each is a function of a session and the folder that holds the input tables.

Those that depend on the calendar take a `run_date`, and those that write take an `output` folder. Beside each
module, `*_sql.py` states the same results in DuckDB SQL, which the tests compare them with.
"""
