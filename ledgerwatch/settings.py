"""Thresholds, weights and tuning knobs in one place.

The scoring values are the business rules of the monitoring desk: rule weights,
ratio and z-score tiers, band cut-offs and the review routing text. The tuning
values only change how work is split across tasks, never a result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Points each rule flag adds to the base score of 10 (the score is clipped to 0..100).
RULE_WEIGHTS = {
    "country_mismatch_flag": 10,
    "night_transaction_flag": 8,
    "high_risk_merchant_flag": 15,
    "international_card_not_present_flag": 15,
    "velocity_flag": 12,
    "sudden_spend_increase_flag": 15,
    "above_prior_max_flag": 8,
    "new_merchant_flag": 7,
}

# Extra points by amount / prior-average ratio: first matching tier wins.
RATIO_TIERS = ((10, 15), (5, 10), (3, 5))

# Extra points by signed amount z-score: first matching tier wins.
Z_SCORE_TIERS = ((5, 10), (3, 5))

# Final-score lower bounds of each risk band, highest first; below the last is "Low".
RISK_BANDS = (("Critical", 80), ("High", 65), ("Medium", 40))

# Review priority and recommended action per risk band.
REVIEW_ROUTING = {
    "Critical": ("Immediate Review", "Block or hold transaction and contact customer"),
    "High": ("Same Day Review", "Queue for fraud analyst review"),
    "Medium": ("Standard Review", "Monitor customer and merchant behavior"),
    "Low": ("Monitor", "No immediate action"),
}

# Numeric score of a Low / Medium / High rating; anything else scores 1.
RATING_SCORES = {"Low": 1, "Medium": 2, "High": 3}

# Defaults written into a transaction that has no merchant.
NO_MERCHANT_NAME = "Peer / Bank Transfer"
NO_MERCHANT_CATEGORY = "Transfer"
NO_MERCHANT_RATING = "Low"

# Feature columns fed to the isolation forest, in model order.
MODEL_FEATURES = (
    "amount",
    "transaction_hour",
    "transactions_last_hour",
    "transactions_last_24h",
    "amount_z_score",
    "amount_to_prior_avg_ratio",
    "merchant_risk_score",
    "kyc_risk_score",
    "triggered_rule_count",
)


@dataclass(frozen=True)
class RuleSettings:
    """Business thresholds plus the knobs that control how work is split.

    ``chunk_seconds`` is the width of the chunks of time into which an
    account's history is cut, so that no account fills a single task. Histories of
    up to ``busy_rows`` rows are read whole where that needs less shuffling.
    """

    base_score: int = 10
    rule_weights: dict = field(default_factory=lambda: dict(RULE_WEIGHTS))
    ratio_tiers: tuple = RATIO_TIERS
    z_score_tiers: tuple = Z_SCORE_TIERS
    velocity_min_count: int = 3
    sudden_spend_multiple: int = 3
    recent_window_rows: int = 10
    night_last_hour: int = 5
    contamination: float = 0.15
    forest_trees: int = 200
    forest_sample_size: int = 256
    forest_seed: int = 42
    chunk_seconds: int = 60
    busy_rows: int = 10_000


DEFAULT_SETTINGS = RuleSettings()
