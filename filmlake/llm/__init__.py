"""LLM training data preparation: archive ingestion, filtering, near-deduplication, tokenization, packing and sharding.

Nothing else in the library imports this package. Its task code is pickled by value and shipped with the job, so
executors need numpy, pyarrow and the tokenizer libraries, but do not need filmlake installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
