"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this subpackage's code with each task, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
