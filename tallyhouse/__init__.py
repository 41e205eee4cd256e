"""A real-time e-commerce data warehouse built on Spark."""

from tallyhouse.session import build_session
from tallyhouse.sources.inputs import Inputs
from tallyhouse.warehouse import Settings, Warehouse

__all__ = ["Inputs", "Settings", "Warehouse", "build_session"]
