"""How much text a task hands to Python at a time."""

from __future__ import annotations

from talefinder.session import BATCH_LIMITS as LIMITS
from talefinder.session import hand_over_few

__all__ = ["LIMITS", "hand_over_few"]
