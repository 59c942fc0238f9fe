"""Preparation of text, chat and embedding corpora for training language models.

Each module holds one operator: functions from DataFrame to DataFrame with a
general interface, and at the end a ``(spark, root)`` job that applies it to the
tables stored below ``root``.
"""
