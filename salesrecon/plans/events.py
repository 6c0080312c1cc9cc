"""The mutual nearest match on a general event stream: clicks paired with purchases.

The same operators as the pickup match, keyed by user: a click pairs with a
purchase by the same user 0 to 2 days later, one to one, nearest from both
sides. Event IDs are numbers and may repeat with other values; exact repeats
of a whole row count once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.operators import matching
from salesrecon.operators.matching import Side
from salesrecon.sources.tables import read_table

CLICK = Side("click_id", "click_ts")
PURCHASE = Side("purchase_id", "purchase_ts")
EVENT_WINDOW = timedelta(days=2)


def _side(events: DataFrame, event_type: str, side: Side) -> DataFrame:
    rows = events.where(F.col("event_type") == event_type).distinct()
    return matching.eligible(
        rows.select(F.col("event_id").alias(side.id), F.col("ts").alias(side.ts), "user_id"),
        [side.id, side.ts, "user_id"])


def event_candidate_pairs_of(events: DataFrame, window: timedelta = EVENT_WINDOW) -> DataFrame:
    """Every (click, purchase) of distinct rows with the same user, purchase 0 to 2 days after."""
    pairs = matching.band_join(_side(events, "click", CLICK), _side(events, "purchase", PURCHASE),
                               ["user_id"], CLICK.ts, PURCHASE.ts, timedelta(0), window)
    return pairs.select("click_id", "click_ts", "purchase_id", "purchase_ts", "user_id")


def event_mutual_match_of(events: DataFrame, window: timedelta = EVENT_WINDOW) -> DataFrame:
    clicks = _side(events, "click", CLICK)
    purchases = _side(events, "purchase", PURCHASE)
    pairs = matching.mutual_nearest_match(clicks, purchases, ["user_id"], CLICK, PURCHASE,
                                          timedelta(0), window)
    return pairs.select("click_id", "purchase_id").distinct()


def event_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interval join alone on the event stream."""
    return event_candidate_pairs_of(read_table(spark, data_dir, "events"))


def event_mutual_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks paired one to one with the nearest later purchase of the same user."""
    return event_mutual_match_of(read_table(spark, data_dir, "events"))


_EVENT_CTES = """
clicks_all AS (SELECT event_id AS click_id, ts AS click_ts, user_id
               FROM (SELECT DISTINCT * FROM events WHERE event_type = 'click')
               WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL),
purchases_all AS (SELECT event_id AS purchase_id, ts AS purchase_ts, user_id
                  FROM (SELECT DISTINCT * FROM events WHERE event_type = 'purchase')
                  WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL),
pairs_all AS (
  SELECT c.click_id, c.click_ts, p.purchase_id, p.purchase_ts, c.user_id
  FROM clicks_all c JOIN purchases_all p ON c.user_id = p.user_id
   AND p.purchase_ts BETWEEN c.click_ts AND c.click_ts + INTERVAL 2 DAY),
pairs AS (SELECT DISTINCT * FROM pairs_all),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY click_id ORDER BY purchase_ts, purchase_id, click_ts, user_id) AS a,
    row_number() OVER (PARTITION BY purchase_id ORDER BY click_ts DESC, click_id, purchase_ts, user_id) AS b
  FROM pairs)"""

EVENT_CANDIDATE_PAIRS_SQL = f"WITH {_EVENT_CTES} SELECT * FROM pairs_all"
EVENT_MUTUAL_MATCH_SQL = (f"WITH {_EVENT_CTES} SELECT DISTINCT click_id, purchase_id FROM ranked "
                          f"WHERE a = 1 AND b = 1")
