"""Operators that prepare text for training language models.

Each module holds one operator with a general interface, and the job that
applies it to a folder of tables. Rows travel through the operators inside a
struct column, so a caller's extra columns never clash with computed ones.
"""
