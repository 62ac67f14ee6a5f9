"""DuckDB reference queries for the `dashboard` plans."""

from paywarden.plans.shared_sql import SEVERITY_CLASS, SEVERITY_COUNTS, blank, utc_date

ALERT_LISTING = f"""
SELECT lookup_id, row_number() OVER (PARTITION BY lookup_id ORDER BY alert_seq) AS list_position, a.*
FROM alert_lookups l JOIN stored_alerts a ON CASE
    WHEN NOT {blank("l.user_id")} THEN a.user_id = l.user_id
    WHEN NOT {blank("l.severity")} THEN upper(a.severity) = upper(l.severity)
    ELSE true END
"""

ALERTS_BY_USER = "SELECT * FROM stored_alerts WHERE user_id = 'acct-hub'"
ALERTS_BY_SEVERITY = "SELECT * FROM stored_alerts WHERE upper(severity) = 'HIGH'"
ALERT_STATS = f"SELECT {SEVERITY_COUNTS} FROM stored_alerts"

TOP_ALERTED_USERS = f"""
SELECT alert_date,
    row_number() OVER (PARTITION BY alert_date ORDER BY critical DESC, high DESC, total_alerts DESC, user_id)::int
        AS queue_position,
    * EXCLUDE (alert_date)
FROM (SELECT {utc_date("detected_at")} AS alert_date, user_id, {SEVERITY_COUNTS}
    FROM stored_alerts WHERE user_id IS NOT NULL AND detected_at IS NOT NULL GROUP BY ALL)
QUALIFY queue_position <= 10
"""

ALERT_BREAKDOWN = f"""
SELECT grouping(alert_date, severity, location)::int AS rolled_up, alert_date, severity, location,
    count(*) AS alert_count, count(DISTINCT user_id) AS user_count, count(DISTINCT txn_id) AS txn_count
FROM (SELECT * REPLACE ({SEVERITY_CLASS} AS severity), {utc_date("detected_at")} AS alert_date FROM stored_alerts)
GROUP BY CUBE (alert_date, severity, location) HAVING count(*) > 0
"""
