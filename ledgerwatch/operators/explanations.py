"""Why a transaction got its rule-based score: the points of each rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import is_true
from ledgerwatch.operators.reports import over_stages
from ledgerwatch.operators.scoring import tier_points
from ledgerwatch.settings import DEFAULT_SETTINGS, RuleSettings


def explain_scores(scored: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each score with ``rule_points``, a map from rule to points, and their sum before clipping.

    Rules that give no points, also because their value is null, are absent.
    """
    points = {"base": F.lit(settings.base_score)}
    points |= {flag: F.when(is_true(flag), weight) for flag, weight in settings.rule_weights.items()}
    points |= {name: F.nullif(tier_points(F.col(name), tiers), F.lit(0)) for name, tiers in (
        ("amount_to_prior_avg_ratio", settings.ratio_tiers), ("amount_z_score", settings.z_score_tiers))}
    entries = F.array(*[F.struct(F.lit(name), value.cast("int").alias("points")) for name, value in points.items()])
    given = F.filter(entries, lambda entry: entry["points"].isNotNull())
    return scored.select(
        "transaction_id", F.map_from_entries(given).alias("rule_points"),
        F.aggregate(given, F.lit(0), lambda total, entry: total + entry["points"]).alias("raw_score"), "rule_based_risk_score")


def rule_totals(explained: DataFrame) -> DataFrame:
    """How many transactions each rule gave points, and how many in all."""
    return explained.select(F.explode("rule_points").alias("rule", "points")).groupBy("rule").agg(
        F.count("*").alias("transaction_count"), F.sum("points").alias("total_points")).orderBy(F.desc("total_points"), "rule")


# Reference SQL (DuckDB, over the raw tables registered under their names): the totals by rule.
RULE_TOTALS_SQL = over_stages("""
, points AS (
  SELECT 'base' AS rule, 10 AS points FROM scored
  UNION ALL SELECT 'country_mismatch_flag', 10 FROM scored WHERE country_mismatch_flag
  UNION ALL SELECT 'night_transaction_flag', 8 FROM scored WHERE night_transaction_flag
  UNION ALL SELECT 'high_risk_merchant_flag', 15 FROM scored WHERE high_risk_merchant_flag
  UNION ALL SELECT 'international_card_not_present_flag', 15 FROM scored WHERE international_card_not_present_flag
  UNION ALL SELECT 'velocity_flag', 12 FROM scored WHERE velocity_flag
  UNION ALL SELECT 'sudden_spend_increase_flag', 15 FROM scored WHERE sudden_spend_increase_flag
  UNION ALL SELECT 'above_prior_max_flag', 8 FROM scored WHERE above_prior_max_flag
  UNION ALL SELECT 'new_merchant_flag', 7 FROM scored WHERE new_merchant_flag
  UNION ALL SELECT 'amount_to_prior_avg_ratio', CASE WHEN amount_to_prior_avg_ratio >= 10 THEN 15 WHEN amount_to_prior_avg_ratio >= 5 THEN 10 ELSE 5 END
    FROM scored WHERE amount_to_prior_avg_ratio >= 3
  UNION ALL SELECT 'amount_z_score', CASE WHEN amount_z_score >= 5 THEN 10 ELSE 5 END FROM scored WHERE amount_z_score >= 3)
SELECT rule, count(*) AS transaction_count, sum(points)::BIGINT AS total_points FROM points GROUP BY rule
""")
