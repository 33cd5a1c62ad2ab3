"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweir.plans.errors import queries as errors
from tallyweir.plans.groups import queries as groups
from tallyweir.plans.hosts import queries as hosts
from tallyweir.plans.journal import queries as journal
from tallyweir.plans.logs import queries as logs
from tallyweir.plans.offsets import queries as offsets
from tallyweir.plans.topics import queries as topics
from tallyweir.plans.words import queries as words

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (topics, words, logs, errors, hosts, offsets, groups, journal)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
