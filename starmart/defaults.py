"""Default business constants for jobs."""

from datetime import date

# The date dimension covers 2016-01-01 to 2024-03-18.
CALENDAR_START = date(2016, 1, 1)
CALENDAR_DAYS = 3000

# The named queries assume an extract taken on EXTRACT_DATE, followed by feeds up to FEED_END_DATE.
EXTRACT_DATE = date(2021, 6, 23)
FEED_END_DATE = date(2021, 7, 31)

# Placeholder for missing contact details in the dimensions.
UNKNOWN = "Unknown"

# Key of the optional unknown member, used for orders without a customer.
# The audit reports any real customer with this ID.
UNKNOWN_CUSTOMER_ID = -1
