"""Screen, score and vet newly listed tokens with PySpark."""

from tokensieve.rules import DEFAULT_RULES, Rules
from tokensieve.sources.store import Store, read_table

__all__ = ["DEFAULT_RULES", "Rules", "Store", "read_table"]
