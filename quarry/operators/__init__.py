"""Relational operators built from DataFrame calls.

Each function takes and returns DataFrames (or Columns), so operators compose with
``DataFrame.transform`` and run the same in batch and streaming plans.
"""
