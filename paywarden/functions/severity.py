"""Column expressions for alert severities, which producers send as free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
OTHER = "OTHER"

SEVERITIES = (CRITICAL, HIGH, MEDIUM)
SEVERITY_ORDER = (*SEVERITIES, OTHER)


def has_severity(name: str | None) -> Column:
    """Check whether the alert's severity equals `name`, ignoring case. Whitespace is not trimmed."""
    return F.upper("severity") == F.upper(F.lit(name))


def normalize_severity() -> Column:
    """Uppercase the alert's severity, mapping unknown or missing values to OTHER."""
    severity = F.upper("severity")
    return F.when(severity.isin(*SEVERITIES), severity).otherwise(OTHER)


def severity_counts() -> list[Column]:
    """Return the aggregate expressions `total_alerts`, `critical`, `high` and `medium`."""
    by_severity = [
        F.count_if(has_severity(name)).alias(name.lower()) for name in SEVERITIES
    ]
    return [F.count("*").alias("total_alerts"), *by_severity]
