"""Preparation of training text: extraction, filtering, de-duplication and packing.

Every operator takes DataFrames and returns DataFrames.  ``queries`` applies
each of them to the landed tables of a folder.
"""
