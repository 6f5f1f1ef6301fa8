"""Operators for building text training data: cleaning, near copies,
decontamination, sharding, archives, chats and subword segmentation.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.
"""
