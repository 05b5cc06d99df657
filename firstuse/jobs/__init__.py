"""End-to-end jobs.

Each job takes an output folder and writes only to its own sub-folders and files within it.
"""
