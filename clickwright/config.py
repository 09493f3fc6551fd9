"""Names, defaults and parameters of the click-model job."""

from __future__ import annotations

from dataclasses import dataclass, field

# Ads whose impressions feed the click models.
ALLOWED_ADS = (7529, 7530)

# The 23 categorical features, in feature-vector order.
FEATURES = (
    "modeltype", "camp", "adid", "dev", "li", "ref", "br", "os", "zip", "city",
    "reg", "adv", "adf", "content", "zid", "html", "adSize", "dayofweek",
    "heading", "url", "hr", "minute", "day",
)

# The 28 columns of the labelled example table, in order.
EXAMPLE_COLUMNS = (
    "maindsrowid", "modeltype", "rowid", "camp", "adid", "dev", "li", "ref",
    "br", "os", "zip", "city", "reg", "createdtime", "adv", "adf", "content",
    "zid", "adrequestid", "html", "adSize", "dayofweek", "heading", "url",
    "hr", "minute", "day", "click",
)

# Log and payload field names mapped to feature names; the feature names are
# the token prefixes of exported models ("dev_Mobile", "zip_02134", ...).
RENAMES = {
    "devicename": "dev", "LI_NAME": "li", "mainDSrowID": "maindsrowid",
    "rowID": "rowid", "modelType": "modeltype", "adid": "adid",
    "zipcode": "zip", "browser": "br", "os": "os", "advertiserid": "adv",
    "campaignid": "camp", "adformatId": "adf", "contentHash": "content",
    "zoneid": "zid", "city": "city", "region": "reg", "hour": "hr",
    "day": "day", "referer": "ref", "html": "html", "adSize": "adSize",
    "dayofweek": "dayofweek", "heading": "heading", "url": "url",
}

# Text that stands for a missing value; it is an ordinary feature level.
NULL_LEVEL = "null"

# Local hour, minute and weekday used when the user's time is unknown.
TIME_DEFAULTS = {"hr": 21, "minute": 47, "day": 4}

# Salts of the md5-based reproducible split and negative sample.
SPLIT_SALT = "42:"
DROP_SALT = "drop:42:"
# A row trains when the first 8 hex digits of its md5 are below this cut,
# which is 0.7 of the hash range.
TRAIN_CUT = "b3333333"

# Number of negative request ids removed for class rebalancing.
NEGATIVES_TO_REMOVE = 100_000
# A model run removes at most this share of them, so that both classes remain.
SHARE_TO_REMOVE = 0.5


@dataclass(frozen=True)
class JobConfig:
    """Parameters of one click-model run."""

    allowed_ads: tuple = ALLOWED_ADS
    features: tuple = FEATURES
    negatives_to_remove: int = NEGATIVES_TO_REMOVE
    share_to_remove: float = SHARE_TO_REMOVE
    split_salt: str = SPLIT_SALT
    drop_salt: str = DROP_SALT
    train_cut: str = TRAIN_CUT
    threshold: float = 0.5
    reg_param: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6
    standardization: bool = True
    # Training rows that one task fits in memory; larger models are fitted in blocks.
    rows_per_block: int = 100_000
    time_defaults: dict = field(default_factory=lambda: dict(TIME_DEFAULTS))
