"""Job entry points that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.reshape import union_all
from quotemill.session import new_scratch_path
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Warehouse
