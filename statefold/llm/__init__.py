"""Preparation of training text: quality, duplicates, leaks, licenses, secrets, mixing and sharding.

Every operator takes and returns DataFrames and works on whole texts. ``queries`` holds one
ready-made job per operator over a folder of tables.
"""
