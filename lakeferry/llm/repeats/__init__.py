"""Remove passages that already appear in an earlier document, using a distributed sparse suffix array."""

from lakeferry.llm.repeats.removal import remove_repeated_passages

__all__ = ["remove_repeated_passages"]
