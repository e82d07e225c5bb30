"""Operators that turn raw documents and web pages into training data for language models."""

from pyspark import cloudpickle

import airtally

# Serialize the library's code with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(airtally)
