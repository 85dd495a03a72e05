"""Explainable rule scoring, final score, risk bands and review routing.

``score_rules`` is a weighted sum of the feature stage's flags plus tiers of
the amount ratio and z-score. The final score lifts the rule score with the
isolation-forest score when one is available; it never lowers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import is_high_risk, is_true, risk_band, routing
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings
from ledgerwatch.sources.schemas import SCORED_COLUMNS


def tier_points(value: Column, tiers) -> Column:
    expr = F.lit(0)
    for threshold, points in reversed(tiers):
        expr = F.when(value >= threshold, F.lit(points)).otherwise(expr)
    return expr


def rule_score(settings: RuleSettings = DEFAULT_SETTINGS, columns=None) -> Column:
    """Weighted rule score in 0..100 (2 places).

    Starts at the base score, adds each true flag's weight, then a tier of
    ``amount_to_prior_avg_ratio`` (missing counts as 1) and of the signed
    ``amount_z_score`` (missing counts as 0). Flags absent from ``columns`` add
    nothing.
    """
    score = F.lit(float(settings.base_score))
    for flag, weight in settings.rule_weights.items():
        if columns is None or flag in columns:
            score = score + F.when(is_true(flag), F.lit(weight)).otherwise(F.lit(0))
    ratio = F.coalesce(F.col("amount_to_prior_avg_ratio").cast("double"), F.lit(1.0))
    z = F.coalesce(F.col("amount_z_score").cast("double"), F.lit(0.0))
    score = score + tier_points(ratio, settings.ratio_tiers) + tier_points(z, settings.z_score_tiers)
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)), 2).cast("double")


def final_score(rule: Column, anomaly: Column, available: Column) -> Column:
    """max(rule, 0.6 * anomaly + 0.4 * rule), missing anomaly as 0, clipped and rounded.

    Without a model the final score is the rule score.
    """
    blended = F.coalesce(anomaly, F.lit(0.0)) * 0.6 + rule * 0.4
    lifted = F.round(F.least(F.greatest(F.greatest(rule, blended), F.lit(0.0)), F.lit(100.0)), 2)
    return F.when(available, lifted).otherwise(rule)


def add_review_routing(df: DataFrame) -> DataFrame:
    """Band, review priority and recommended action from ``final_risk_score``."""
    return (
        df.withColumn("risk_band", risk_band("final_risk_score"))
        .withColumn("review_priority", routing("risk_band", 0))
        .withColumn("recommended_action", routing("risk_band", 1))
    )


def score_transactions_rules_only(features: DataFrame,
                                  settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 64-column scored stage without the model: final score = rule score."""
    scored = features.withColumns({
        "rule_based_risk_score": rule_score(settings, features.columns),
        "isolation_forest_score": F.lit(None).cast("double"),
        "isolation_forest_anomaly_flag": F.lit(False),
        "isolation_forest_available": F.lit(False),
    })
    scored = scored.withColumn("final_risk_score", F.col("rule_based_risk_score"))
    return add_review_routing(scored).select(*SCORED_COLUMNS)


def high_risk_queue(scored: DataFrame) -> DataFrame:
    """Critical and High rows with every scored column."""
    return scored.filter(is_high_risk())


def scored_order() -> list[Column]:
    """Display order of the scored stage: highest final score first, then time."""
    return [F.col("final_risk_score").desc(), F.col("transaction_ts").asc(),
            F.col("transaction_id").asc()]


def score_transactions(features: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS,
                       contamination: float | None = None, use_model: bool = True) -> DataFrame:
    """The 64-column scored stage; with ``use_model`` the forest can lift scores."""
    if not use_model:
        return score_transactions_rules_only(features, settings)
    from ledgerwatch.operators.anomaly import add_isolation_forest_scores

    with_rules = features.withColumn("rule_based_risk_score", rule_score(settings, features.columns))
    scored = add_isolation_forest_scores(with_rules, settings, contamination)
    scored = scored.withColumn("final_risk_score", final_score(
        F.col("rule_based_risk_score"), F.col("isolation_forest_score"),
        F.col("isolation_forest_available")))
    return add_review_routing(scored).select(*SCORED_COLUMNS)


# Reference SQL (DuckDB): the rules-only scored stage over the feature stage (``features``).
RULES_SCORED_SQL = """
WITH r AS (
  SELECT f.*,
    round(least(greatest(10
      + CASE WHEN country_mismatch_flag THEN 10 ELSE 0 END
      + CASE WHEN night_transaction_flag THEN 8 ELSE 0 END
      + CASE WHEN high_risk_merchant_flag THEN 15 ELSE 0 END
      + CASE WHEN international_card_not_present_flag THEN 15 ELSE 0 END
      + CASE WHEN velocity_flag THEN 12 ELSE 0 END
      + CASE WHEN sudden_spend_increase_flag THEN 15 ELSE 0 END
      + CASE WHEN above_prior_max_flag THEN 8 ELSE 0 END
      + CASE WHEN new_merchant_flag THEN 7 ELSE 0 END
      + CASE WHEN coalesce(amount_to_prior_avg_ratio, 1) >= 10 THEN 15
             WHEN coalesce(amount_to_prior_avg_ratio, 1) >= 5 THEN 10
             WHEN coalesce(amount_to_prior_avg_ratio, 1) >= 3 THEN 5 ELSE 0 END
      + CASE WHEN coalesce(amount_z_score, 0) >= 5 THEN 10
             WHEN coalesce(amount_z_score, 0) >= 3 THEN 5 ELSE 0 END, 0), 100), 2)::DOUBLE
      AS rule_based_risk_score
  FROM features f
), b AS (
  SELECT *, CAST(NULL AS DOUBLE) AS isolation_forest_score, false AS isolation_forest_anomaly_flag,
    false AS isolation_forest_available, rule_based_risk_score AS final_risk_score,
    CASE WHEN rule_based_risk_score >= 80 THEN 'Critical' WHEN rule_based_risk_score >= 65 THEN 'High'
         WHEN rule_based_risk_score >= 40 THEN 'Medium' ELSE 'Low' END AS risk_band
  FROM r
)
SELECT *,
  CASE risk_band WHEN 'Critical' THEN 'Immediate Review' WHEN 'High' THEN 'Same Day Review'
       WHEN 'Medium' THEN 'Standard Review' ELSE 'Monitor' END AS review_priority,
  CASE risk_band WHEN 'Critical' THEN 'Block or hold transaction and contact customer'
       WHEN 'High' THEN 'Queue for fraud analyst review'
       WHEN 'Medium' THEN 'Monitor customer and merchant behavior'
       ELSE 'No immediate action' END AS recommended_action
FROM b
"""
