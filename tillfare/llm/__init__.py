"""Text preprocessing for language model training: scanning, filtering, deduplication and tokenisation.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need this package's dependencies installed but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
