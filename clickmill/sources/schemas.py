"""Explicit schemas for all inputs, which avoid the extra scan needed for schema inference."""

RATING_LINES = "file_name string, line string"
VISIT_LOG = "uid string, ts string, url string"
WEBLOGS = "uid string, visits array<struct<timestamp: bigint, url: string>>"
COHORT_LISTS = "file_name string, autousers array<string>"
CLIENT_PROFILES = "uid string, age int, gender string"
DOMAIN_CATS = "domain string, category string"
SHOP_VISITS = "doc_id bigint, category string, event_type string, item_id string, item_price bigint, timestamp bigint, uid string"
SHOP_TOPIC = (
    "msg_offset bigint, msg_partition bigint, appended_at timestamp, value binary"
)
EVENT_ARCHIVE = "event_type string, category string, item_id string, item_price string, timestamp string, uid string, date string"
MATRIX_CELLS = "uid string, item_label string, n bigint"
MATRIX_SNAPSHOTS = f"{MATRIX_CELLS}, snapshot_date string"

TABLES = {
    "rating_lines": RATING_LINES,
    "visit_log": VISIT_LOG,
    "weblogs": WEBLOGS,
    "cohort_lists": COHORT_LISTS,
    "client_profiles": CLIENT_PROFILES,
    "domain_cats": DOMAIN_CATS,
    "shop_visits": SHOP_VISITS,
    "shop_topic": SHOP_TOPIC,
    "event_archive": EVENT_ARCHIVE,
    "matrix_snapshots": MATRIX_SNAPSHOTS,
}
