"""LLM training data preparation: filtering, deduplication, decontamination and mixing.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* they return one row per input row, so empty input produces empty output;
* null text is treated as empty, and long text is never truncated;
* null and duplicate IDs are preserved, and identical rows produce identical results;
* extra columns are ignored, regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
