"""Column expressions for monetary amounts, dates, string parsing and business rules."""
