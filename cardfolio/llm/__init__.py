"""Operators that prepare text documents for language-model training.

Each module holds one operator with its general interface and the job that applies it to a folder of tables.  Nothing
else in ``cardfolio`` imports this subpackage.
"""
