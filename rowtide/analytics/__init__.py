"""Analytics on the activity log and identity resolution on its change log.

Event type matching is case- and whitespace-sensitive. Prices are rounded to cents before they are
summed. Rows that differ only in id are counted separately.
"""
