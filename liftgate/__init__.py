"""Liftgate: rollout decisions for randomized experiments, on Apache Spark."""

from liftgate.policy import Policy
from liftgate.session import build_session
from liftgate.sources.warehouse import Warehouse

__all__ = ["Policy", "Warehouse", "build_session"]
