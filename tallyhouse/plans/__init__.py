"""Warehouse jobs and reports, grouped by subject area.

Each has an entry point that takes ``(spark, data_dir)``, runs over the input directory and returns the result. The
adjacent ``.sql`` file of the same name is an independent reference query used by the tests.
"""
