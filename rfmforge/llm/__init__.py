"""Operators that prepare web text as language-model training data, and the queries that apply them."""
