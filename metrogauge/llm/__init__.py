"""Text corpus preprocessing for LLM training. The rest of metrogauge does not depend on it.

Operators that add columns preserve all input columns, overwriting any with the same name as an
output column. A *word* is a sequence of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need metrogauge installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
