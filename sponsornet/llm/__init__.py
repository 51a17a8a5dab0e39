"""Preparing text for language-model training: cleaning, deduplication, tokens, packing and chat data.

Every operator is a function from DataFrames to DataFrames with its own
interface; :mod:`sponsornet.llm.queries` applies them to the stored tables.
"""
