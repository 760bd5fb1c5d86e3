"""Batch jobs.

Every job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables also
take an output directory. Jobs that can be expressed in SQL have a ``.sql`` file of the same name
alongside them; see :mod:`syncline.statements`.
"""
