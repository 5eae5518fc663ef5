"""Text corpus preprocessing for language model training.

Each operator takes and returns DataFrames. :mod:`tillmark.llm.queries` applies them to a directory
of tables. Nothing else in the library depends on this package.
"""
