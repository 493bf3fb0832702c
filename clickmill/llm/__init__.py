"""Jobs that turn a web crawl into training data for language models.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle functions that run in Python workers by value, so executors do not need the package
# installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text data fills Spark's default 64 MB Arrow batches, and an executor and its Python workers hold
# several copies per task. The most memory-intensive jobs lower the limit for their session.
SMALL_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "2m"
