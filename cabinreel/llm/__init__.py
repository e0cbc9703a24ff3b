"""Text corpus preprocessing for LLM training: filtering, scanning, scoring and data layout.

Unless an operator documents otherwise, null text is treated as empty, texts are never truncated,
duplicate rows each get their own result, ids may be null or duplicated, and empty input produces
empty output. Output columns overwrite input columns with the same name; no other column names
are reserved.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
