"""Relational building blocks: DataFrame -> DataFrame functions."""
