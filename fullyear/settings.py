"""Immutable configuration of the business rules used for estimation."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Maps each catalog type code included in the panel to its product class.
STANDARD_CLASSES = {"E": "E", "G": "E", "X": "X"}


@dataclass(frozen=True)
class Settings:
    """Rules for filtering sales and extrapolating a partial year.

    Attributes:
        class_of_type: Mapping of catalog type code to product class; unmapped types are dropped.
        source_pattern: A line is kept if its source contains this text or regular expression.
        max_period: Highest month number allowed in a file name. Numbers above the season length
            are extra accounting periods, not calendar months.
        season_length: Number of panel rows in a complete series.
        min_months: Coverage threshold. Outlets with fewer distinct months get no estimate.
    """

    class_of_type: Mapping[str, str] = field(default_factory=STANDARD_CLASSES.copy)
    source_pattern: str = "tx"
    max_period: int = 14
    season_length: int = 12
    min_months: int = 10

    def __post_init__(self) -> None:
        if not self.class_of_type:
            raise ValueError("class_of_type must map at least one type code")
        if not 1 <= self.max_period <= 99:
            raise ValueError("max_period must fit the two digits of a file name")
        if not 1 <= self.season_length <= self.max_period:
            raise ValueError("season_length must lie between 1 and max_period")
        if not 1 <= self.min_months <= self.max_period:
            raise ValueError("min_months must lie between 1 and max_period")


DEFAULTS = Settings()
