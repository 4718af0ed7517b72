"""tessera: data-science table work on Spark DataFrames.

Profiling, cleaning and feature encoding, pivots and slicing, customer value
(RFM, CLTV), basket rules, collaborative filtering, model evaluation and
tuning on MLlib, and measurements of image collections stored as voxel tables.
Every operator takes and returns DataFrames built from Spark's own
expressions, so Catalyst plans the work and the data stays on the executors.
"""

__version__ = "0.1.0"
