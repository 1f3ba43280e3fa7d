"""Operators for preparing text corpora for language-model training.

Each module holds one operator; :mod:`linework.llm.queries` applies them to a
folder of tables. All of them select the columns they need by name first, so
further columns of the input never clash with theirs.
"""
