"""Spark jobs for the back office of a music and podcast streaming service."""

from tunetally.session import build_session
from tunetally.sources.dataset import Dataset

__all__ = ["Dataset", "build_session"]
