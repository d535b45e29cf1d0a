"""Operators that turn raw documents and web pages into training data.

Each module holds one operator with its own general interface; ``jobs`` holds
the thin (spark, tables_dir) jobs that apply them to whole tables.
"""
