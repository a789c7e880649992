"""Jobs that prepare text and embeddings for language-model training.

Executors receive this package's Python code by value with each task, so they need only PySpark,
NumPy, pandas, PyArrow and the tokenizer libraries installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
