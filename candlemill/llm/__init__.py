"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`; vectors are rows with an integer `vec_id`
and an `embedding`. Operators that return their input rows pass through all other columns,
regardless of name, except that an output column overwrites an input column of the same name. Empty
input produces an empty result. Nothing else in the library depends on this package.
"""
