"""Preparation of training text: scoring, cleaning, deduplication, decontamination and tokenisation.

Every operator is a function of a DataFrame of documents (an id column and a
text column, ``doc_id`` and ``text`` unless told otherwise). ``queries`` holds
the ready-to-run jobs over a data folder.
"""
