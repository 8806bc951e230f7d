"""Parameters shared by the jobs, with the defaults the jobs use."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Tunable settings of the preparation, mining, factorisation and serving jobs."""

    exclude_items: tuple[str, ...] = ()
    seed: int = 42
    train_share: float = 0.8
    k: int = 5
    # Support threshold: an itemset is frequent when at least
    # max(min_count_floor, ceil(n / support_divisor)) training baskets hold it.
    min_count_floor: int = 2
    support_divisor: int = 500
    min_confidence: float = 0.0
    metric: str = "confidence"
    als_rank: int = 10
    als_max_iter: int = 10
    als_reg: float = 0.1
    als_alpha: float = 1.0
    als_weight: str = "proportion"
    tuning_trials: int = 20
    tuning_rank_range: tuple[int, int] = (1, 100)
    tuning_iter_range: tuple[int, int] = (1, 10)
    tuning_parallelism: int = 4
    eval_sample_rows: int = 3000

    def min_count(self, n: int) -> int:
        """Absolute support threshold for ``n`` training baskets, in integers."""
        return max(self.min_count_floor, -(-n // self.support_divisor))
