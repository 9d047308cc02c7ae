"""Spark pipeline that builds validated, point-in-time data marts from daily market data vendor responses."""

from quotemill.models.catalog import Models
from quotemill.session import build_session
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Warehouse

__all__ = ["Inputs", "Models", "Warehouse", "build_session"]
