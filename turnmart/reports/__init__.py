"""Dashboard and audit reports. Each is a function that takes DataFrames and returns a DataFrame.

A ``staging`` argument must be the nested staging table. A ``turns``, ``docs`` or ``evals`` argument
accepts either that table or the corresponding fact table, which keeps rows after staging expires.
"""
