"""Corpus preparation for LLM training: licences, languages, deduplication, scoring, mixing and tokenization.

Operators take and return DataFrames; ``queries`` applies them to the tables in a data directory. Unless its
docstring says otherwise, an operator

- returns every input row with all its columns, so empty input produces empty output;
- treats null text as an empty string, and never truncates text;
- treats rows with null or duplicate ids as separate documents;
- overwrites input columns that share a name with one of its outputs, and leaves all others unchanged.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks, so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
