"""Jobs: each reads a dataset folder and returns (and, where stated, writes) one result.

Every job takes ``(spark, root)``, ``root`` being the folder holding the
input tables, plus keyword parameters with defaults.
"""
