"""Ready-made queries: functions of a session and a folder of input tables that return a DataFrame.

In place of the folder a query also takes open `Inputs`, such as `Store.live(inputs)`.

Dates and clocks are keyword arguments whose defaults describe the close of the first quarter of
2024. A query that stores something works in a new folder under the session's checkpoint folder and
never changes its inputs; to keep tables from day to day, call `remitflow.plans` with a `Store`.

Beside each module stands one ending in `_sql`, which states the same results in DuckDB's SQL. The
library never runs that SQL; the tests compare the two.
"""
