"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators share these conventions:

* A *word* is a run of characters other than ASCII whitespace. A null text has no words.
* Input column names are configurable. All other columns pass through regardless of their names,
  unless an output column of the same name overwrites them.
* Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
