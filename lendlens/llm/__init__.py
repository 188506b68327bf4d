"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a thin
``run_*`` job over the ``documents`` table. Operators take the id and text
columns they need by name and return new columns, so other columns of the
input, whatever their names, do no harm.
"""
