"""rfmforge: customer RFM scoring, segmentation and clustering on Spark.

Raw retail invoice lines go in; cleaned lines, per-customer recency /
frequency / monetary metrics, 1-5 scores, rule-based segments, K-Means
clusters with PCA coordinates, and per-segment revenue reports come out.
Every step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Python workers (K-Means rounds, silhouette blocks,
# file parsers) are shipped with their code, so executors need not have this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
