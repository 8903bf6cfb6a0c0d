"""Operators for preparing language-model training data: duplicates, filters, personal data,
licences, tokens, archives, mixing and nearest neighbours."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
