"""Text corpus preparation for language model training.

Nothing else in the library depends on this subpackage. Its operators read only their documented
columns, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
