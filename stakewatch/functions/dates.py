"""Expressions for parsing an event's free-form ``date`` string."""

# yyyy, yyyy-m or yyyy-m-d; the day may be followed by a space or T and a time component.
_VALID_DATE_PATTERN = r"(?s)^\s*(?!0000)\d{4}(-\d{1,2}(-\d{1,2}([ T].*)?)?)?\s*\z"


def try_parse_date(column: str = "date") -> str:
    """Return SQL that parses ``column`` as a date. Invalid input yields null and never raises.

    The regex is needed because Spark's cast also accepts signed and overlong years. Strings in the
    standard ten-character format cannot contain those, so they skip the regex.
    """
    fast_path = f"octet_length({column}) = 10 AND {column} >= '1' AND substr({column}, 5, 1) = '-'"
    return (
        f"CASE WHEN ({fast_path}) OR {column} RLIKE r'{_VALID_DATE_PATTERN}' "
        f"THEN try_cast({column} AS DATE) END"
    )


def truncate_to_month(column: str = "day") -> str:
    """Return SQL that truncates the date in ``column`` to the first day of its month."""
    return f"trunc({column}, 'month')"
