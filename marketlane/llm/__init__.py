"""Preparation of text corpora for language-model training, as Spark jobs.

Near-duplicate grouping, quality rules and a quality classifier, personal
data, web-archive derivatives, chat formatting, tokenization, packing,
sharding and vector search. Each module holds one operator on DataFrames;
`jobs` applies them to landed tables.

Task functions travel with the job, so executors need numpy, pyarrow,
xxhash, regex and tokenizers, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
