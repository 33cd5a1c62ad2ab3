"""Command-line interface. Spark configuration comes from ``spark-submit`` or the cluster defaults."""

import logging
from collections.abc import Sequence

from tallyweir.cli.arguments import build_parser
from tallyweir.workspace import temporary_tables
