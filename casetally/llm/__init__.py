"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. It requires ``pyahocorasick``, ``regex``
and ``xxhash`` on every cluster node.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need the package installed. For this to
# work, they may reference this subpackage's functions and classes, but not its modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
