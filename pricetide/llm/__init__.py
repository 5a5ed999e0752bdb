"""Preparing text corpora for language-model training: cleaning, filtering, de-duplicating, packing.

Functions that run inside tasks travel with the job, so executors need numpy
and pyarrow (and tokenizers where texts are tokenized) but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
