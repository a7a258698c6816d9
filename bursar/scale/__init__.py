"""Joins, windows, medians and graph algorithms that stay exact and balanced under heavy key skew.

These utilities are domain-agnostic. The operators use them wherever a plain window or join would
send all rows for one customer, day or policy to a single task.
"""
