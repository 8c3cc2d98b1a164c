"""Corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library imports this package. Its operators follow these conventions:

* They read only the columns they need, so extra input columns never clash with internal ones.
* Rows with a null id are ignored. Rows that share an id are treated as redeliveries of one row.
* Null text is treated as empty, texts are never truncated, and empty input gives empty output.
* All randomness comes from hashing the row id and a seed, so reruns and task retries are deterministic.
* Intermediate tables are written to ``spark.checkpoint.dir`` and survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
