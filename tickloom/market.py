"""Market symbols and time constants, used as operator defaults."""

from datetime import timedelta

HOME_CURRENCY = "LCU"
MAIN_STABLE_COIN = "PEGX"
LEAD_COIN = "ORBX"
HOME_UTC_OFFSET = timedelta(hours=3, minutes=30)

# The asset feed prices coins in a stablecoin; the rate feed prices stablecoins in local currency.
ASSET = "asset"
RATE = "rate"
FEEDS = (ASSET, RATE)

# Maximum time difference between paired ticks, candle window duration, watermark delay,
# and topic retention period.
PAIR_TOLERANCE = timedelta(seconds=30)
CANDLE_WIDTH = timedelta(minutes=10)
ALLOWED_LATENESS = timedelta(minutes=10)
TOPIC_RETENTION = timedelta(days=2)

# Most assets are quoted in the main stablecoin, so streaming joins salt that key to reduce skew.
HOT_QUOTE_SALT_BUCKETS = 8
