"""Column expressions for parsing, exact arithmetic, timestamps and labelling.

A column argument typed as ``str`` accepts a column name or any SQL expression, so both
``ratio("revenue", "spent")`` and ``ratio("sum(revenue)", "count(*)")`` work.
"""
