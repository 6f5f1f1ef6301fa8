"""Batch operators over typed position reports.

Every function takes and returns DataFrames.  Per-vehicle sequences go
through :mod:`roadsense.operators.sequence`, which keeps them balanced when
one vehicle id holds a large share of the rows.
"""
