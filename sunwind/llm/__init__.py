"""Operators that prepare text corpora for training language models.

Functions of this package travel to Spark's Python workers by value, so the
package needs to be installed where the application starts and nowhere else.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
