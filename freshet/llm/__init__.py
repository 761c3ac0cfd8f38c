"""Operators that prepare a text corpus for training a language model.

Text operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless
documented, so extra columns may have any name. Null text is treated as empty, and empty input
produces empty output. Each operator documents how it handles duplicate rows and null ids.
"""
