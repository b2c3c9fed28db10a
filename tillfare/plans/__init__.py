"""Jobs and reports for each business domain, as DataFrame plans.

Each domain has a ``queries`` module that binds its plans to a data directory, and a ``sql`` directory with
independent reference implementations in DuckDB SQL that the tests compare results against.
"""
