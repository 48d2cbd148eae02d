"""A warehouse of daily equity prices, built and queried with PySpark."""

from closebell.session import build_session
from closebell.sources.store import Store
from closebell.sources.warehouse import Warehouse

__all__ = ["Store", "Warehouse", "build_session"]
