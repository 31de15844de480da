"""Operators that prepare a text corpus for language model training.

Nothing else in the library depends on this package. Its functions are pickled by value and shipped
with the tasks that use them, so it does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
