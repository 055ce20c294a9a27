"""Preparation of text for training language models: filters, de-duplication, mixing, token files.

Operators take and return DataFrames and never change their input. Each names the columns it reads
in its arguments; other columns, whatever their names, are ignored or passed through as stated.
``queries`` applies the operators to a folder of tables.
"""
