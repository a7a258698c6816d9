"""Banking and insurance transformations, as functions from DataFrames to DataFrames.

`tx` is always the ledger, with the `bank_transactions` schema. Thresholds and window lengths are
parameters that default to the current business rules.
"""
