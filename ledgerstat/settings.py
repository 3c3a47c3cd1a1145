"""Constants that define the ledger's units and the statistics' periods."""

# The ledger's native coin: its symbol, display decimals, and the rate pair
# that prices one whole coin in USD.
BASE_SYMBOL = "GBYTE"
BASE_DECIMALS = 9
BASE_UNITS_PER_COIN = 1e9
BASE_USD_PAIR = "GBYTE_USD"
USD_PAIR_SUFFIX = "_USD"
# Spelling of the base coin in the balance feed.
BASE_BALANCE_ASSET = "base"

HOUR_SECONDS = 3600
DAY_SECONDS = 86400

# Top-N limits of the leaderboard queries.
DEFAULT_LIMIT = 50
MAX_LIMIT = 1000


def period_seconds(timeframe) -> int:
    """Length of one period: exactly ``'daily'`` selects days, anything else hours."""
    return DAY_SECONDS if timeframe == "daily" else HOUR_SECONDS


def timeframe_name(timeframe) -> str:
    return "daily" if timeframe == "daily" else "hourly"


class _AllAssets:
    """Sentinel for "no asset filter", distinct from ``None`` (the base coin)."""

    _instance = None

    def __new__(cls):
        if cls._instance is None:
            cls._instance = super().__new__(cls)
        return cls._instance

    def __repr__(self):
        return "ALL"

    def __reduce__(self):
        return (_AllAssets, ())


ALL = _AllAssets()
