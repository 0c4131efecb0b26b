"""Default parameters for the standard reports. Each job accepts overrides as keyword arguments."""

# The valuation currency for prices and portfolios, and the currencies shown in the profit table.
VALUATION_CURRENCY = "btc"
MAIN_CURRENCIES = ("btc", "bch", "eth", "ltc")

# The reporting day, and the start, midpoint and end of its peak hour.
REPORT_DAY = "2019-07-01"
PEAK_START = "2019-07-01 12:00:00"
PEAK_MIDDLE = "2019-07-01 12:30:00"
PEAK_END = "2019-07-01 13:00:00"

# The start of trading, and the as-of timestamp of the stored books.
TRADING_START = "2019-06-18 00:00:00"
BOOKS_DATE = "2019-07-03 00:00:00"
