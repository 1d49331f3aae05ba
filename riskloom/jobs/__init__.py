"""Batch jobs that compose operators and write their results.

Jobs with an ``output`` directory write only to their own subdirectories. Reruns overwrite them, so
no duplicates are created. Subdirectory names are unique, so jobs can share an output directory.
"""
