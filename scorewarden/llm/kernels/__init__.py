"""NumPy and Arrow kernels that the corpus operators run inside Spark tasks.

These modules import nothing from the rest of the library and are pickled by value with the tasks that use them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
