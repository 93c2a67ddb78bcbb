"""Operators that turn raw text, embeddings and conversations into training data.

Each operator reads the columns listed in its docstring and ignores or passes through the rest,
regardless of name. Intermediate tables are written to the shared checkpoint folder, so losing an
executor only reruns its active tasks. Nothing else in the library imports this package.
"""
