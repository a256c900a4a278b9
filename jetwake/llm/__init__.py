"""Text corpus preprocessing for LLM training: extraction, deduplication, decontamination and packing.

Nothing else in the library depends on this package. Its task functions are pickled by value and shipped with the job,
so executors need NumPy, Arrow, ``tokenizers``, ``xxhash`` and ``zstandard``, but not jetwake itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
