"""One frozen configuration for the feature and model jobs.

Every rule that the jobs would otherwise hard-code lives here, so a team can
run the same jobs on another shop network, another calendar or another horizon
by passing a changed copy (``dataclasses.replace``).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TrialGrid:
    """Boosted-tree search space: every learning rate is tried with every
    leaf budget, learning rates outermost, leaf budgets ascending."""

    learning_rates: tuple[float, ...] = (0.005, 0.001)
    num_leaves: tuple[int, ...] = (10, 31, 255, 400)
    max_rounds: int = 1000
    patience: int = 150
    feature_fraction: float = 0.75
    bagging_fraction: float = 0.75
    seed: int = 10


@dataclass(frozen=True)
class ForecastConfig:
    # Column names of the monthly panel.
    period: str = "date_block_num"
    shop: str = "shop_id"
    item: str = "item_id"

    # Units kept strictly between these bounds; returns and bulk lines go.
    units_low: float = 0.0
    units_high: float = 1000.0
    # Prices kept above the low bound and up to and including the high bound.
    price_low: float = 0.0
    price_high: float = 50000.0

    # Duplicate shop ids and the shop each duplicates (old id, kept id).
    shop_aliases: tuple[tuple[int, int], ...] = ((0, 57), (1, 58), (10, 11), (39, 40))
    # Exact city spellings to correct (wrong, right).
    city_corrections: tuple[tuple[str, str], ...] = (("!Ольмарск", "Ольмарск"),)

    # Labels carried by fewer dimension rows than this become `other_label`.
    min_label_count: int = 5
    other_label: str = "other"

    # Month index 0 is January of this year.
    base_year: int = 2013
    # Lags counted in rows of a shop-item series; months below max(lags) only warm them up.
    lags: tuple[int, ...] = (1, 2, 3)
    # Columns whose name contains this pattern are clipped to the range.
    clip_pattern: str = "_cnt"
    clip_low: float = 0.0
    clip_high: float = 20.0

    validation_period: int = 33
    horizon: int = 34

    grid: TrialGrid = field(default_factory=TrialGrid)

    # Largest row count a join side may have to be broadcast; bigger sides shuffle.
    broadcast_max_rows: int = 1_000_000
    # Panel rows that one task sorts for means and lags.
    partition_rows: int = 500_000
    # Salt buckets for the month x item expansion when the shop side is too big to broadcast.
    grid_salt_buckets: int = 64

    @property
    def keys(self) -> list[str]:
        return [self.period, self.shop, self.item]

    @property
    def warmup(self) -> int:
        return max(self.lags)


DEFAULT = ForecastConfig()
