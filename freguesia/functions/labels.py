"""Flags, labels and normalised keys derived from single rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freguesia.sources.schemas import DELIVERED, KNOWN_STATUSES

# RFM segment labels, as the business reports spell them: champion, loyal, recent, potential,
# at risk, lost.
CHAMPION = "Campiao"
LOYAL = "Cliente Fiel"
RECENT = "Cliente Recente"
POTENTIAL = "Potencial"
AT_RISK = "Em Risco"
LOST = "Perdido"
SEGMENTS = (CHAMPION, LOYAL, RECENT, POTENTIAL, AT_RISK, LOST)

# Churn risk bands: probability in (0, 0.3], (0.3, 0.6] and (0.6, 1].
LOW_RISK = "Baixo Risco"
MEDIUM_RISK = "Medio Risco"
HIGH_RISK = "Alto Risco"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_delivered(status: str | Column) -> Column:
    """True exactly when the status is 'entregue'; false for variants and for NULL."""
    return _col(status).eqNullSafe(F.lit(DELIVERED))


def is_known_status(status: str | Column) -> Column:
    """True when the status is one of the four statuses as spelled; false for NULL."""
    return F.coalesce(_col(status).isin(*KNOWN_STATUSES), F.lit(False))


def rfm_segment(r_score: str | Column, f_score: str | Column) -> Column:
    """First matching rule on the recency and frequency scores; the monetary score plays no part."""
    r, f = _col(r_score), _col(f_score)
    return (
        F.when((r >= 4) & (f >= 4), CHAMPION)
        .when((r >= 3) & (f >= 3), LOYAL)
        .when((r >= 4) & (f <= 2), RECENT)
        .when((r <= 2) & (f >= 3), AT_RISK)
        .when((r <= 2) & (f <= 2), LOST)
        .otherwise(POTENTIAL)
    )


def risk_band(probability: str | Column) -> Column:
    """Risk band with right-closed intervals; 0 and anything outside (0, 1] get NULL."""
    p = _col(probability)
    return (
        F.when((p > 0) & (p <= 0.3), LOW_RISK)
        .when((p > 0.3) & (p <= 0.6), MEDIUM_RISK)
        .when((p > 0.6) & (p <= 1.0), HIGH_RISK)
    )


def churn_flag(days_since_last_order: str | Column, threshold_days: int = 30) -> Column:
    """1 when more than ``threshold_days`` whole days passed since the last order, else 0."""
    return (_col(days_since_last_order) > F.lit(threshold_days)).cast("int")


def email_key(email: str | Column) -> Column:
    """Email trimmed of surrounding white space and lower-cased; empty becomes NULL."""
    key = F.lower(F.regexp_replace(_col(email), r"^\s+|\s+$", ""))
    return F.when(key != "", key)


def state_key(state: str | Column) -> Column:
    """State code trimmed and upper-cased; NULL or empty becomes NULL."""
    key = F.upper(F.regexp_replace(_col(state), r"^\s+|\s+$", ""))
    return F.when(key != "", key)
