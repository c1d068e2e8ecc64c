"""Text corpus preparation for language-model training. Nothing else in the library depends on this package.

Each operator's docstring lists its required input columns. An output column overwrites
an input column of the same name; other input columns are never read or changed.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
