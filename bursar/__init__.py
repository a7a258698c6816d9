"""Bank-ledger and insurance-claim analytics on PySpark."""

__version__ = "0.1.0"
