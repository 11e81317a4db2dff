"""Scaling, k-means fitting, model selection and scoring.

A sweep over k (`selection.sweep_k`) uses the modules in this order:

scaling    computes each feature's mean and standard deviation in one aggregation
blocks     caches the standardised rows; every later step scans this cache
starts     initialises every candidate's centres with four passes of k-means||
lloyd      runs one iteration per pass for all active candidates
selection  computes each candidate's silhouette score in a final pass

`kernels` contains the numerical routines that tasks run during a pass. The resulting `model` is
applied by `scoring` and updated by `refining` and `online`. `summary` and the silhouette modules
need only labelled rows, not a model.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
