"""Predefined jobs over a table directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A plan only selects inputs, dates and outputs; the logic lives in the other packages. Plans never
modify `data_dir`. They write to the given path or to a new one in the shared directory.
"""
