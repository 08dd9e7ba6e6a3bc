"""Clickstream constants: event names, shared key columns and the stored event schema."""

# Event names that the tracker sends.
LAUNCH = "e_l"
PAGE_VIEW = "e_pv"
PRODUCT_VIEW = "e_bp"
CART_ADD = "e_ad"
SEARCH = "e_s"
KNOWN_EVENTS = (LAUNCH, PAGE_VIEW, PRODUCT_VIEW, CART_ADD, SEARCH)

# Report labels for a subtotal, a data value that collides with the subtotal label, and a missing value.
ALL = "all"
ESCAPED_ALL = "(all)"
UNKNOWN = "unknown"

LOCATION_KEY = ("country", "province", "city")
PROVINCE_KEY = ("country", "province")
EVENT_KEY = ("access_time", "uid", "event_name")
VISIT_KEY = ("uid", "sid")

# Maps standard request parameters to event columns. Any other parameter goes to `extra_params`.
PARAMETER_COLUMNS = {
    "uid": "uid",
    "sid": "sid",
    "en": "event_name",
    "pl": "platform",
    "b_n": "browser_name",
    "b_v": "browser_version",
    "os_n": "os_name",
    "pid": "product_id",
    "url": "url",
    "ref": "referrer",
    "tt": "title",
    "kw": "keyword",
    "ct": "client_time",
    "ver": "tracker_version",
    "sdk": "sdk",
    "b_rst": "screen",
    "b_usa": "user_agent",
    "l": "language",
}

# `first_load` and `last_load` are the sequence numbers of the loads that inserted and last updated the event.
EVENT_SCHEMA = ", ".join(
    [
        "row_key string, access_time bigint, ip string, country string, province string, city string",
        *(f"{column} string" for column in PARAMETER_COLUMNS.values()),
        "extra_params map<string,string>, event_date date, first_load int, last_load int",
    ]
)
