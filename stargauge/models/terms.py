"""Term definitions for additive rating models."""

from __future__ import annotations

from dataclasses import dataclass

# The non-key columns of a stored model.
MODEL_COLUMNS = ("term", "n", "effect", "vector", "part")


@dataclass(frozen=True)
class Term:
    """A model term with one effect per value of the column ``key``.

    ``coarse`` marks a low-cardinality key. Consecutive coarse terms are fitted in a single pass over the
    ratings, which affects performance but never the result.
    """

    name: str
    key: str
    coarse: bool = False

    def __post_init__(self) -> None:
        if self.name == "mean" or self.key.lower() in MODEL_COLUMNS:
            raise ValueError(
                f"A term cannot be called mean, nor have one of {MODEL_COLUMNS} as its key."
            )

    @property
    def effect(self) -> str:
        """The name of this term's effect column in scored rows."""
        return f"{self.name}_effect"

    @property
    def support(self) -> str:
        """The name of the column in scored rows that holds the key's training row count (null for an unseen key)."""
        return f"{self.name}_n"


ITEM = Term("item", "item_id")
USER = Term("user", "user_id")
YEAR = Term("year", "release_year", coarse=True)
WEEK = Term("week", "week", coarse=True)
GENRE = Term("genre", "genres", coarse=True)

ITEM_USER = (ITEM, USER)
ITEM_USER_YEAR = (ITEM, USER, YEAR)
FOUR_TERMS = (ITEM, USER, YEAR, WEEK)
