"""Operators that turn raw documents into training data for language models.

Every operator takes DataFrames and returns DataFrames. An operator reads only
the columns it names, so further columns of the input, whatever their names,
neither disturb it nor reach its result unless its docstring says so.
"""
