"""Default business parameters for jobs. Callers can override them."""

from datetime import date

# Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own date.
AS_OF = date(2024, 12, 31)

# Chosen to match AS_OF: the start of the latest bar load, and the pooled forest's training cutoff.
LOADED_SINCE = date(2024, 12, 24)
POOLED_CUTOFF = date(2024, 10, 1)

# Dates around AS_OF that the signal journal replays.
JOURNAL_DAYS = (date(2024, 12, 30), AS_OF, date(2025, 1, 3))

# Lookback periods for the screen and the cross-asset panel, in calendar days.
SCREEN_LOOKBACK_DAYS = 180
PANEL_LOOKBACK_DAYS = 1825

# The price vendor's ticker suffix for the exchange.
EXCHANGE_SUFFIX = ".NS"

# Number of symbols per list to screen, and to use as targets for the cross-asset models.
SYMBOLS_PER_LIST = 500
TARGETS_PER_LIST = 4

# Window lengths for indicators and labels, in bars.
FAST_SMA_BARS = 20
SLOW_SMA_BARS = 50
RSI_BARS = 14
FORWARD_BARS = 5
PANEL_HORIZONS = 7
TRADE_BARS = 7

# Return threshold for labels, and the maximum premium over the moving average that counts as a touch.
MOVE_THRESHOLD = 0.02
TOUCH_PROXIMITY = 0.01

# Model settings. The screen holds out one row in five, the cross-asset ensemble one in four.
SEED = 42
FOREST_TREES = 100
POOLED_DEPTH = 6
NEIGHBOURS = 5
SCREEN_HOLDOUT_DIVISOR = 5
ENSEMBLE_HOLDOUT_DIVISOR = 4
GOOD_ACCURACY_THRESHOLD = 0.5

# Minimum number of overlapping returns for a meaningful correlation between two symbols.
MIN_SHARED_RETURNS = 60
