"""cartlens: purchase prediction over e-commerce clickstreams, built on Spark.

The package turns raw view, cart and purchase events into session statistics and
a labelled session-product training table, encodes and splits that table, trains
and tunes boosted-tree classifiers with Spark MLlib, scores and explains stored
tree ensembles, and reduces (label, score) tables to evaluation curves.  Every
operator is a ``DataFrame -> DataFrame`` function; the jobs in ``cartlens.jobs``
wire them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
