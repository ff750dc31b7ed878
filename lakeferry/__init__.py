"""Migrate analytics workspaces between cloud accounts with Spark and verify the results."""

from lakeferry.run import Run
from lakeferry.session import build_session
from lakeferry.sources.estate import Estate

__all__ = ["Estate", "Run", "build_session"]
